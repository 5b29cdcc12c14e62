"""All stages of the corpus pipeline on a small corpus with odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    draw = random.Random(12)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    shared = "This notice stands in very many of the documents"
    item = prose(40)
    texts = [f"{prose(90)}\n{shared}\n{prose(60)}" for _ in range(30)]
    # Copies come in pairs, as lines that three documents share would go before.
    texts[10], texts[13] = texts[9], texts[12] + " once more"
    texts[20] = f"{prose(80)} {item} {prose(80)}"
    texts += [None, "", "too short", "## | " * 80]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"{number}"))
        docs = spark.read.parquet(str(tmp_path / f"{number}"))
        assert docs.columns == columns
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["quality rules"]) == set(range(30))
    assert [i for i, text in left["line dedup"].items() if shared in text] == [29]
    assert set(left["near duplicates"]) == set(range(30)) - {10, 13}
    assert set(left["benchmark decontamination"]) == set(range(30)) - {10, 13, 20}
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(left["benchmark decontamination"])
