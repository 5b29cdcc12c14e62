"""Main text of web pages by the best-scoring stretch of a page.

A page is read as a row of words and tags. Each has a weight: how much
likelier it is inside the marked-up article of a labelled page than outside,
as a logarithm. The stretch with the largest sum, found in one scan, is the
main text; elements that never belong to it are cut out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In a tag, a quote opens a value only right after "="; a tag or comment that never ends takes the rest of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|))*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that are never part of an article.
ASIDE_TAGS = frozenset("nav aside form footer menu button select dialog".split())
#: Whole names in an element's class, id or role that mark it as no part of an article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie footer menu nav navigation "
    "newsletter notice promo related share sidebar social sponsored subscribe ad-banner ad-container ad-slot comment-form comment-list "
    "comments-area cookie-banner cookie-notice main-menu main-nav nav-menu navbar page-footer related-articles related-posts share-buttons "
    "sharing side-bar site-footer site-nav social-links social-share widget-area contentinfo complementary".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags that do not end a block of text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Headers often hold the title inside an article, and the name of the site outside.
HEADER_NAMES = frozenset("header site-header page-header masthead".split())
#: Elements whose end tag may be missing, by the tags that end them; other blocks end a paragraph.
ENDED_BY = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"),
            "tr": ("tr", "td", "th", "p"), "option": ("option",)}
#: Used where no page marks its article.
PLAIN_WEIGHTS = {"#word": 0.5, "p": 1.0, "br": 0.0, "b": 0.0, "h1": 1.0, "h2": 1.0}
OTHER_TAG = -4.0


def _implied_end(opened: list[tuple[str, int, bool]], count: Counter, tag: str) -> int:
    """How many open elements stay open when ``tag`` starts, as list items, cells and paragraphs may lack an end tag."""
    ends, left = ENDED_BY.get(tag, ("p",)), len(opened)
    to_find = sum(count[end] for end in ends)
    for k in range(len(opened) - 1, -1, -1):
        if not to_find:
            break
        if opened[k][0] in ends:
            left = k
            to_find -= 1
        elif opened[k][0] not in INLINE_TAGS:
            break
    return left


def tokens(page: str) -> list[tuple[str, str, bool]]:
    """Kind, content and an aside mark of each part: ``#text``, or a tag name with ``/`` before end tags.

    An aside ends with its own end tag or with the element around it. One that
    holds the page's main element, or else its longest article, is none.
    """
    found, opened, count = [], [], Counter()
    asides, articles, chars = [], [], [0]

    def close(left: int, end: int) -> None:
        while len(opened) > left:
            tag, start, aside = opened.pop()
            count[tag] -= 1
            if aside:
                asides.append((start, end))
            if tag in ARTICLE_TAGS:
                articles.append((tag == "main", chars[end] - chars[start], start, end))

    for m in _TOKEN.finditer(page):
        if (tag := m["tag"]) is None:
            if m["text"] is not None:
                found.append(("#text", m["text"]))
                chars.append(chars[-1] + len(m["text"]))
            continue
        tag = tag.lower()
        if m["end"]:
            if count[tag]:
                at = next(k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == tag)
                close(at + 1, len(found))
                found.append(("/" + tag, ""))
                chars.append(chars[-1])
                close(at, len(found))
                continue
        elif tag not in VOID_TAGS:
            if tag not in INLINE_TAGS:
                close(_implied_end(opened, count, tag), len(found))
            names = {w for own in _NAMES.findall(m["rest"]) for w in "".join(own).lower().split()}
            aside = tag in ASIDE_TAGS or not names.isdisjoint(ASIDE_NAMES) or (
                not any(count[own] for own in ARTICLE_TAGS) and (tag == "header" or not names.isdisjoint(HEADER_NAMES)))
            opened.append((tag, len(found), aside and tag not in ("html", "body")))
            count[tag] += 1
        found.append(("/" * bool(m["end"]) + tag, ""))
        chars.append(chars[-1])
    close(0, len(found))
    first, last = max(articles)[2:] if articles else (-1, -1)
    depth = [0] * (len(found) + 1)
    for start, end in asides:
        if not start <= first < last <= end:
            depth[start] += 1
            depth[end] -= 1
    return [(kind, text, inside > 0) for (kind, text), inside in zip(found, accumulate(depth))]


def count_sides(page: str) -> tuple[Counter, Counter] | None:
    """Words and tags inside and outside the article of a page that marks exactly one."""
    inside, outside, opened, depth = Counter(), Counter(), 0, 0
    for kind, text, aside in tokens(page):
        name = kind.lstrip("/")
        if name in ARTICLE_TAGS:
            depth += -1 if kind[0] == "/" else 1
            opened += kind[0] != "/"
        side = inside if depth > 0 and name not in ARTICLE_TAGS and not aside else outside
        if kind == "#text":
            side["#word"] += len(text.split())
        else:
            side[kind] += 1
    return (inside, outside) if opened == 1 else None


def learn_weights(pages: DataFrame, content: str = "html", key: str = "page_id", most: int = 2000) -> dict[str, float]:
    """Weights from at most ``most`` pages, chosen by a hash of their key, that mark their own article."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = (Counter(), Counter())
            for page in batch.column(0).to_pylist():
                for side, own in zip(total, count_sides(page) or ()):
                    side.update(own)
            kinds = sorted({*total[0], *total[1]})
            yield pa.RecordBatch.from_pydict({"kind": pa.array(kinds, pa.string()), "inside": pa.array([total[0][k] for k in kinds], pa.int64()),
                                              "outside": pa.array([total[1][k] for k in kinds], pa.int64())})

    labelled = pages.where(F.lower(content).rlike("<(article|main)[ >]"))
    chosen = labelled.select(key).orderBy(F.xxhash64(key), key).limit(most)
    counts = (labelled.select(content, key).join(F.broadcast(chosen), key, "left_semi").select(F.col(content).cast("string"))
              .mapInArrow(count, "kind string, inside long, outside long")
              .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    if not any(r["inside"] for r in counts):
        return dict(PLAIN_WEIGHTS)
    inside, outside = sum(r["inside"] for r in counts), sum(r["outside"] for r in counts)
    return {r["kind"]: float(np.log((r["inside"] + 0.5) / (inside + 1)) - np.log((r["outside"] + 0.5) / (outside + 1))) for r in counts}


def best_stretch(weights: np.ndarray) -> tuple[int, int]:
    """Start and end of the neighbouring weights with the largest sum; empty if none is positive."""
    sums = np.concatenate(([0.0], np.cumsum(weights)))
    low = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - low))
    return int(np.argmin(sums[:end + 1])), end


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best stretch, joined by an empty line."""
    found = tokens(page)
    word = weights.get("#word", PLAIN_WEIGHTS["#word"])
    # What will be cut out weighs nothing, so that a notice does not split an article.
    values = np.array([0.0 if aside else word * len(text.split()) if kind == "#text" else weights.get(kind, OTHER_TAG)
                       for kind, text, aside in found])
    start, end = best_stretch(values)
    blocks, block = [], []
    for kind, text, aside in found[start:end]:
        if kind == "#text" and not aside:
            block.append(html.unescape(text))
        elif kind == "br" or kind == "#text":
            block.append(" ")
        elif kind.lstrip("/") not in INLINE_TAGS:
            blocks.append(block)
            block = []
    return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in [*blocks, block])))


def extract_main_text(pages: DataFrame, weights: dict[str, float], key: str = "page_id", content: str = "html") -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` (its code points) of every page.

    A null, empty or purely navigational page has an empty text. Repeated rows
    are each extracted; other columns are left out.
    """
    kind = pages.schema[key].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                             names=[key, "url", "text", "n_chars"])

    return pages.select(key, F.col("url").cast("string"), F.col(content).cast("string")).mapInArrow(
        extract, f"`{key}` {kind}, url string, text string, n_chars long")
