"""From raw documents to a training corpus in token files.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before it kept and the folder of tables, and returns the documents that it keeps, with
the columns of ``documents``; the last returns what the token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.llm import decontaminate, mixing, ngram_join, queries, toxicity
from linework.llm.common import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the lexicon doesn't find toxic."""
    return toxicity.drop_toxic(docs, toxicity.learn(queries.labelled_sample(spark, tables, docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token files' content per document: ``doc_id, start, n_tokens, ids_crc32``."""
    return queries.token_digest(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table, each written as Parquet before the next one reads it."""
    docs = read(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, tables)
        if number < len(STAGES):
            docs = stored(docs, f"stage-{number}")
    return docs
