"""The corpus pipeline, stage by stage, on made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables: clean texts 0 to 39, then copies of 0 to 4, near copies of 5 to 9, two toxic texts, two with a benchmark passage, a null and an empty one."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(900)]
    clean = [rng.choices(words, k=60) for _ in range(40)]
    passage = rng.choices(words, k=15)
    texts = [" ".join(t) for t in [*clean, *clean[:5], *(t[:-2] for t in clean[5:10])]]
    texts += ["you idiot and moron " + " ".join(rng.choices(words, k=9)) for _ in range(2)]  # insults made up for the test
    texts += [" ".join(rng.choices(words, k=30) + passage) for _ in range(2)] + [None, ""]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "abc"[i % 3], "en") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string, source string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", " ".join(passage)), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should_and_nothing_else(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    ids = lambda df: sorted(r["doc_id"] for r in df.select("doc_id").collect())
    expected = [[*range(50), 52, 53, 54, 55], [*range(40), 52, 53, 54, 55], [*range(40), 54, 55]]
    for (_, stage), left in zip(corpus_pipeline.STAGES, expected, strict=False):
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns and ids(kept) == left
        docs = kept
    mixed = corpus_pipeline.mix_sources(spark, docs, corpus)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(range(40))
    assert abs(mixed.count() - 40) <= 3  # as many words as before, and all texts are 60 words long


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_pipeline_writes_the_tokens_of_what_is_left(spark, corpus):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(TOKENIZER).encode
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, corpus).orderBy("start").collect()
    assert rows and {r["doc_id"] for r in rows} <= set(range(40))
    start = 0
    for row in rows:
        assert (row["start"], row["n_tokens"]) == (start, len(encode(texts[row["doc_id"]], add_special_tokens=False).ids) + 1)
        start += row["n_tokens"]
