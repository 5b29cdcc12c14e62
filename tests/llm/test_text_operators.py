"""Every operator on texts against a direct version, with nulls, empty and long
texts, repeated rows and columns whose names clash. All texts are made up for
the tests."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pairlab.llm import (decontamination, licences, line_dedup, main_text, near_duplicates, packing, pseudo_likelihood,
                         quality_classifier, quality_rules, text_arrays, token_counts)
from pairlab.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHARED = "This line is in very many of the documents"
SCHEMA = "doc_id long, text string, n_words string, id string, line string"


def sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    base = sentence(draw, 120)
    texts = [None, "", " \n\t ", "ab", "Été  ça\nva <|endoftext|> it's 12\x00x", base, base, base.upper(), base + " one more",
             base.replace("a", "b", 2), "x " * 40_000, "## | " * 60, f"{SHARED}\n{SHARED}\nand one of its own", f" {SHARED.upper()} \nother"]
    texts += [f"{sentence(draw, 60)}\n{SHARED}\n{sentence(draw, 9)}" for _ in range(20)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "w", "x", "l") for i, t in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_quality_report(docs, none, rows):
    got = {r.doc_id: r for r in quality_rules.quality_report(docs).collect()}
    for i, text in rows:
        words = WORD.findall(text or "")
        seen, again = set(), 0
        for line in filter(WORD.search, (text or "").split("\n")):
            again += line in seen
            seen.add(line)
        grams = list(zip(words, words[1:], words[2:]))
        counts = Counter(grams)
        covered = {k + d for k, g in enumerate(grams) if counts[g] > 1 for d in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered))
        assert tuple(got[i])[1:6] == want
        assert got[i].base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    assert got[5].kept and not got[7].kept and not got[11].kept
    assert quality_rules.quality_report(none).count() == 0


def test_one_repeated_line_is_no_bad_text():
    draw = random.Random(6)
    first, second, third = (sentence(draw, 40) for _ in range(3))
    texts = [f"{first}\n{second}\nRead on\nRead on", f"Read on\n{first}\nRead on", "\n".join(["Read on"] * 5 + [first, second, third]),
             f"{first}\n{second}\n{third}\n{first}\n{second}"]
    assert quality_rules.cascade(text_arrays.as_block(pa.array(texts)), quality_rules.SHAPE_RULES).tolist() == [True, True, True, False]


def test_shared_lines(docs, none, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    goes = lambda i, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and i != max(holders[key(line)])
    got = line_dedup.drop_shared_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    for r in got.collect():
        lines = (dict(rows)[r.doc_id] or "").split("\n")
        kept = [x for x in lines if not goes(r.doc_id, x)]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_near_duplicates(docs, none, rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(30, 31), (31, 30), (40, 40)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(21)} | {(30, 30), (31, 30)}


def test_packing_covers_every_token_once(docs, none, rows):
    path, library = tokenizer("word_bpe_49k.json")
    got = packing.pack_documents(docs, path, end_id=1, size=256, group_pieces=50).collect()
    pieces, places = defaultdict(dict), defaultdict(dict)
    for r in got:
        pieces[r.doc_id][r.start] = r
        places[r.sequence_id][r.offset] = r.length
    for i, text in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        while at < len(ids):
            piece = pieces[i][at]
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes()) and piece.doc_tokens == len(ids)
            at += piece.length
        assert at == len(ids)
    for held in places.values():
        at = 0
        for offset in sorted(held):
            assert offset == at
            at += held[offset]
        assert at <= 256
    assert packing.pack_documents(none, path, end_id=1).count() == 0


def test_token_counts(docs, none, rows):
    path, library = tokenizer("byte_bpe_50k.json")
    got = {r.doc_id: r for r in token_counts.token_counts(docs, path, limit=100, chunk_bytes=2000).collect()}
    for i, text in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 100)
    assert token_counts.token_counts(none, path).count() == 0


def test_benchmark_leaks(spark):
    asked = "Yesterday Tom bought 15 apples for 3 dollars and gave the sister of Tom 4 of them before lunch."
    again = "So: yesterday Bob bought 7 apples for 9 dollars and gave the sister of {} 2 of them before lunch"
    texts = [(1, f"Before that. {asked} After"), (2, again.format("Bob")), (3, again.format("Jim")), (4, "Nothing of the kind"), (5, None), (None, asked), (1, asked)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(7, asked), (7, asked), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.verbatim) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 7, True), (2, 7, False)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} == {3, 4, 5, None}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def leaks(spark, texts: list[str], item: str) -> dict[int, bool]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.verbatim for r in decontamination.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}


def test_leaks_with_names_at_the_start_of_sentences(spark):
    asked = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?"
    texts = [asked.replace("Tom", "Anna"), asked.replace(".", ""), asked.lower(), "Anna has 5 apples. Jim buys 3 more. How many apples does Bob have?"]
    assert leaks(spark, texts, asked) == {0: False, 1: True, 2: True}
    assert leaks(spark, ["They asked, Where does the river end?"], "Where does the river end?") == {0: True}


def test_leaks_of_mostly_numbers_and_names(spark):
    sums, names = "Add 12 and 7 and 30 and 5, 18, 44, 61, 9, 23, 4, 8.", "WHO WROTE THE SONG ABOUT THE RIVER AND THE OLD STONE BRIDGE?"
    assert leaks(spark, [f"Task one. {sums} Done.", sums.replace("30", "31").replace("9", "6")], sums) == {0: True}
    assert leaks(spark, [f"So: {names}", "WHO ATE THE CAKE ABOUT THE TIME AND THE OLD STONE FELL?"], names) == {0: True}


def test_leaks_with_a_word_changed_or_put_in(spark):
    short = "why does the moon look larger when it stands close to the horizon at night"
    long = "a farmer wants to fence a field beside a straight river and needs no fence along the water so which shape gives the largest field"
    put_in = lambda text: " ".join([*text.split()[:len(text.split()) // 2], "really", *text.split()[len(text.split()) // 2:]])
    assert leaks(spark, [short.replace("when", "if"), put_in(short), "the moon does look larger at night"], short) == {0: True, 1: True}
    assert leaks(spark, [put_in(long), long.replace("river", "road")], long) == {0: True, 1: True}


def test_main_text(spark):
    page = ('<html><head><title>A title</title><script>var x = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>'
            '<article><h1>A  title</h1><p>Fish &amp; chips are <b>good</b> food.<div class="ad">Buy now</div><p>They are eaten\nwith salt.</p></article>'
            '<div id="comments"><p>I do not agree with this at all</p></div><footer>&copy; us</footer></body></html>')
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<nav><a>x</a></nav>")], "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.extract_main_text(pages, main_text.learn_weights(pages)).collect()}
    assert got[1].text == "A title\n\nFish & chips are good food.\n\nThey are eaten with salt." and got[1].n_chars == len(got[1].text)
    assert [got[k].text for k in (2, 3, 4)] == ["", "", ""]


def test_main_text_in_wrappers_with_telling_names():
    story = "<h1>Bread</h1><p>Mix the flour with water and let it rest for a day.</p>"
    text = "Bread\n\nMix the flour with water and let it rest for a day."
    for page in (f'<div class="content has-sidebar">{story}</div>', f'<article class="post comment-open">{story}</article>',
                 f'<form id="menu"><main>{story}</main></form>', f'<ul><li class="menu">Home</ul><div>{story}</div>',
                 f'<ul><li class="menu">Home<li class="menu">News</ul><article>{story}</article><div id="comments"><article>I disagree</article></div>'):
        assert main_text.main_text(page, {**main_text.PLAIN_WEIGHTS, **dict.fromkeys(("ul", "/ul", "li", "div", "/div", "/p", "/h1"), 0.0)}) == text


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "text"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
             ("a/b/c/y.txt", None), ("a/b/z.txt", "intro\nThis work is licensed under the GNU General Public License, version 3.\nmore"), ("q.txt", "a driving licence")]
    got = {r.path: (r.licence, r.inherited_from) for r in licences.scan_licences(spark.createDataFrame(files * 2, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/x.txt": ("MIT", "a"), "a/b/COPYING": ("Apache-2.0", None), "a/b/c/y.txt": ("Apache-2.0", "a/b"),
                   "a/b/z.txt": ("GPL-3.0", None), "q.txt": (None, None)}


def test_whole_licence_texts_and_wrapped_headers(spark):
    texts = {name: own[-1] for name, own in licences.all_templates().items() if len(own[-1]) > 600}
    wrapped = "\n".join(f"# {line}" for line in textwrap.wrap(licences.HEADERS["GPL-2.0"], 60))
    files = [(f"{name}/LICENSE", f"Copyright (c) 2020 A. Person\n\n{own}") for name, own in texts.items()]
    files += [("src/a.py", f"{wrapped}\nimport os\n"), ("src/b.c", f"/* Copyright 2020\n{texts['ISC']}*/\nint x;"), ("GPL-2.0/c.py", "x = 1")]
    got = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {f"{name}/LICENSE": name for name in texts} | {"src/a.py": "GPL-2.0", "src/b.c": "ISC", "GPL-2.0/c.py": "GPL-2.0"}


def test_classifier_on_held_out_labels(spark, sf001, none):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_classifier.fit(docs, labels)
    got = quality_classifier.quality_scores(docs, model).join(labels, "doc_id").where("held_out").select("score", "predicted", "quality").collect()
    good, bad = ([r.score for r in got if r.quality == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9 and np.mean([r.predicted == r.quality for r in got]) > 0.9
    assert quality_classifier.quality_scores(none, model).count() == 0


def test_words_in_order_are_likelier(spark, none):
    draw = random.Random(1)
    text = lambda: " ".join(f"{draw.choice(['the', 'a'])} {draw.choice(['cat', 'dog', 'cow'])} {draw.choice(['eats', 'sees'])}" for _ in range(30))
    docs = spark.createDataFrame([(k, text()) for k in range(200)] + [(900, None)], "doc_id long, text string")
    path, _ = tokenizer("word_bpe_49k.json")
    encoded = pseudo_likelihood.encode(docs, path)
    model = pseudo_likelihood.fit(encoded, path, passes=60)
    mixed = docs.select("doc_id", F.concat_ws(" ", F.array_sort(F.split("text", " "))).alias("text"))
    own, other = ({r.doc_id: r.per_token for r in pseudo_likelihood.pseudo_likelihood(d, model).collect()}
                  for d in (encoded, pseudo_likelihood.encode(mixed, path)))
    assert all(own[k] > other[k] for k in range(200)) and own[900] is None
    empty = pseudo_likelihood.encode(none, path)
    assert pseudo_likelihood.pseudo_likelihood(empty, pseudo_likelihood.fit(empty, path)).count() == 0


def test_texts_encoded_together_equal_texts_encoded_alone():
    path, whole = tokenizer("word_bpe_49k.json")
    texts = ["The cat  sat.\nThe cat", None, "", " ", "the (cat) na\u00efve 3.14 \U0001f600", "\n\nsat."]
    encoder = packing.WordEncoder(path)
    for _ in range(2):
        ids, sizes = encoder.encode_all(pa.array(texts))
        alone = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert sizes.tolist() == list(map(len, alone)) and ids.tolist() == sum(alone, [])


def test_chances_of_all_tokens_add_up_to_one():
    counts = np.array([0, 50, 7, 0, 30, 0, 3])
    network = pseudo_likelihood.Network(counts)
    for _ in range(20):
        network.token_logs(np.repeat(np.arange(7), counts), np.array([counts.sum()]), learn=True)
    chances = [np.exp(network.token_logs(np.array([1, 2, k, 4, 1]), np.array([5]))[2]) for k in range(7)]
    assert abs(sum(chances) - 1) < 1e-5 and chances[0] == chances[3] == chances[5] > 0


def test_a_word_depends_on_words_further_away(spark):
    draw = random.Random(2)
    pairs = [("red", "fire"), ("blue", "water"), ("green", "grass"), ("white", "snow")]
    text = lambda shift: " ".join(f"{pairs[k][0]} is {pairs[(k + shift) % 4][1]} and" for k in draw.choices(range(4), k=40))
    docs = spark.createDataFrame([(k, text(0)) for k in range(200)], "doc_id long, text string")
    path, _ = tokenizer("word_bpe_49k.json")
    encoded = pseudo_likelihood.encode(docs, path)
    model = pseudo_likelihood.fit(encoded, path, passes=60)
    swapped = pseudo_likelihood.encode(spark.createDataFrame([(k, text(1)) for k in range(200)], "doc_id long, text string"), path)
    own, other = ([r.per_token for r in pseudo_likelihood.pseudo_likelihood(d, model).collect()] for d in (encoded, swapped))
    assert min(own) > max(other) + 0.5


def test_token_probabilities_add_up_to_one():
    draw = np.random.default_rng(3)
    network = pseudo_likelihood.Network(draw.integers(0, 50, 3000))
    for _ in range(3):
        network.token_logs(draw.integers(0, 3000, 5000), np.array([3000, 0, 2000]), learn=True)
    texts = np.tile([5, 9, 700, 0, 8, 2, 1], (3000, 1))
    texts[:, 3] = np.arange(3000)
    logs = network.token_logs(texts.ravel(), np.full(3000, 7)).reshape(-1, 7)[:, 3]
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-3)


def test_token_probabilities_equal_a_direct_computation():
    draw = np.random.default_rng(4)
    network = pseudo_likelihood.Network(draw.integers(0, 40, 300))
    for _ in range(5):
        network.token_logs(draw.integers(0, 300, 2000), np.array([900, 1100]), learn=True)
    ids, near = draw.integers(0, 300, 40), pseudo_likelihood.NEAR
    inputs, positions, classes, tokens = (w.astype(float) for w in network.weights)
    softmax = lambda v: np.exp(v) / np.exp(v).sum()
    row = [network.edge] * near + list(network.rank[ids]) + [network.edge] * near
    wanted = []
    for k in range(near, len(row) - near):
        around = row[k - near:k] + row[k + 1:k + near + 1]
        hidden = np.append(np.tanh(sum(inputs[t] * p for t, p in zip(around, positions))), 1)
        own = network.class_of[row[k]]
        low, high = network.starts[own:own + 2]
        wanted.append(np.log(softmax(classes @ hidden)[own] * softmax(tokens[low:high] @ hidden)[row[k] - low]))
    assert network.token_logs(ids, np.array([40])) == pytest.approx(np.array(wanted), abs=1e-4)
