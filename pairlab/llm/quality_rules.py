"""Quality rules as a short-circuit cascade.

A rule rejects texts. Before the run every rule is timed on a sample, and the
rules are ordered by the share of texts they reject per second they cost, so
that cheap rules that reject much come first and later rules see fewer texts.
The order changes the cost only: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.llm import text_arrays as ta

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = ta.byte_set(SYMBOLS)
_IS_UPPER = ta.byte_set(bytes(range(ord("A"), ord("Z") + 1)))
_IS_LOWER = ta.byte_set(bytes(range(ord("a"), ord("z") + 1)))
_IS_LETTER = ~(ta.IS_SPACE | ta.IS_CONTINUATION)
_hash = ta.SpanHash()

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
FEWEST_WORDS, MOST_REPEATED_PERCENT = 50, 50


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes a block of texts and returns a flag for each."""

    name: str
    rejects: Callable[[ta.Block], np.ndarray]


def count_words(block: ta.Block) -> np.ndarray:
    return np.bincount(ta.words(block)[0], minlength=len(block))


def repeated_words(block: ta.Block) -> np.ndarray:
    """Words of each text that lie in a three-word window found twice or more in it."""
    text, starts, ends = ta.words(block)
    first, hashes = ta.windows(_hash(block.data, starts, ends), text, 3)
    first = first[ta.repeated(ta.within(hashes, text[first]))]
    covered = np.zeros(len(text), dtype=bool)
    for k in range(3):
        covered[first + k] = True
    return np.bincount(text[covered], minlength=len(block))


def _repeats(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and characters, without white space, of every line that holds a word and equals an earlier line."""
    text, starts, ends = ta.lines(block)
    filled = np.concatenate(([0], np.cumsum(_IS_LETTER[block.data])))
    full = filled[ends] > filled[starts]
    text, starts, ends = text[full], starts[full], ends[full]
    again = ta.seen_before(ta.within(_hash(block.data, starts, ends), text))
    return text[again], (filled[ends] - filled[starts])[again]


def repeated_lines(block: ta.Block) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    return np.bincount(_repeats(block)[0], minlength=len(block))


def _symbols(block: ta.Block) -> np.ndarray:
    return 10 * block.per_text(_IS_SYMBOL[block.data]) > count_words(block)


def _capitals(block: ta.Block) -> np.ndarray:
    upper, lower = block.per_text(_IS_UPPER[block.data]), block.per_text(_IS_LOWER[block.data])
    return 10 * upper > 3 * (upper + lower)


def _same_lines(block: ta.Block) -> np.ndarray:
    text, chars = _repeats(block)
    repeated = np.bincount(text, chars, minlength=len(block))
    return (np.bincount(text, minlength=len(block)) > 1) & (10 * repeated > 3 * block.per_text(_IS_LETTER[block.data]))


#: Too short, or mostly made of repeated three-word windows.
BASE_RULES = (
    Rule("few words", lambda b: count_words(b) < FEWEST_WORDS),
    Rule("repeated windows", lambda b: 100 * repeated_words(b) > MOST_REPEATED_PERCENT * count_words(b)),
)
#: More than one symbol in ten words, three tenths of the letters capitals, or three tenths of the
#: characters in repeated lines. A single repeated line says little about a text and is left to the removal of lines.
SHAPE_RULES = (
    Rule("symbols", _symbols),
    Rule("capitals", _capitals),
    Rule("repeated lines", _same_lines),
)


def cascade(block: ta.Block, rules: Sequence[Rule], alive: np.ndarray | None = None) -> np.ndarray:
    """Which texts no rule rejects; each rule sees only the texts that those before it left."""
    kept = np.ones(len(block), dtype=bool) if alive is None else alive.copy()
    for rule in rules:
        left = np.flatnonzero(kept)
        if not len(left):
            break
        kept[left] = ~rule.rejects(block if len(left) == len(block) else block.take(left))
    return kept


def rule_costs(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 2000,
               seed: int = 17) -> list[dict]:
    """Texts, rejected texts and seconds of every rule on about ``sample_rows`` texts."""
    total = docs.count()
    if not total:
        return []

    def timed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(0)):
                spent, rejected = [], []
                for rule in rules:
                    began = time.perf_counter()
                    rejected.append(int(rule.rejects(block).sum()))
                    spent.append(time.perf_counter() - began)
                yield pa.RecordBatch.from_pydict({
                    "rule": [r.name for r in rules], "texts": [len(block)] * len(rules), "rejected": rejected, "seconds": spent})

    found = (docs.select(F.col(text).cast("string")).sample(min(1.0, sample_rows / total), seed)
             .mapInArrow(timed, "rule string, texts long, rejected long, seconds double")
             .groupBy("rule").agg(F.sum("texts").alias("texts"), F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")))
    return [r.asDict() for r in found.collect()]


def ordered(rules: Sequence[Rule], costs: list[dict]) -> list[Rule]:
    """The rules by falling rejections per second; without figures, as given."""
    worth = {c["rule"]: c["rejected"] / max(c["seconds"], 1e-9) for c in costs}
    return sorted(rules, key=lambda r: -worth.get(r.name, 0.0))


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = BASE_RULES + SHAPE_RULES) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text no rule rejects. A null text counts as empty."""
    chain = ordered(rules, rule_costs(docs, rules, text))
    at = docs.columns.index(text)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [cascade(block, chain) for block in ta.blocks(batch.column(at))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(passed, docs.schema)


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   rules: Sequence[Rule] = SHAPE_RULES) -> DataFrame:
    """Measures and verdict of every text.

    Returns ``key``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (a base
    rule rejects the text) and ``kept`` (neither a base rule nor one of
    ``rules`` does). Null texts count as empty; repeated rows are each
    reported; other columns are left out.
    """
    chain = ordered(rules, rule_costs(docs, rules, text))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                n, again = count_words(block), repeated_words(block)
                failed = (n < FEWEST_WORDS) | (100 * again > MOST_REPEATED_PERCENT * n)
                values = [n, block.per_text(_IS_LETTER[block.data]), block.per_text(_IS_SYMBOL[block.data]),
                          repeated_lines(block), again, failed, cascade(block, chain, ~failed)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), *map(pa.array, values)],
                    names=[key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(measured, f"`{key}` {kind}, {MEASURES}, kept boolean")
