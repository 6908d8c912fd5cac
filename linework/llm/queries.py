"""The training-data operators applied to a folder of tables.

Every function takes the session and the folder, runs one operator over its whole table
and returns one row per document, page or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import (
    decontaminate, fill_in_middle, html_text, language_id, language_model, mixing, ngram_join, secret_scan, source_audit, token_codes, toxicity, url_filter, vector_search,
)
from linework.llm.common import read
from linework.session import work_path

URL_RULES: list[url_filter.Rule] = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents and read them back: ``doc_id, start, n_tokens, ids_crc32``."""
    return token_digest(spark, read(spark, tables, "documents"))


def token_digest(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents' tokens written to a new token file, and what a reader finds in it."""
    path = work_path(spark, "tokens")
    token_codes.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_codes.read_checksums(spark, path)


def labelled_sample(spark: SparkSession, tables: str, docs: DataFrame, rows: int = 20_000) -> DataFrame:
    """``text, toxic`` of at most ``rows`` labelled documents outside the held-out fifth, chosen by a hash of their id."""
    labels = read(spark, tables, "labels").where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"), 5, 0))
    chosen = labels.select(F.col("doc_id").alias("labelled"), "toxic").orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(rows)
    # At most ``rows`` ids and labels, whatever the size of the tables.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "toxic")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from learning; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, by a lexicon learned from the labels."""
    docs = read(spark, tables, "documents")
    lexicon = toxicity.learn(labelled_sample(spark, tables, docs))
    return toxicity.score(docs, lexicon).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page."""
    return html_text.extract(read(spark, tables, "pages"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every page's URL."""
    return url_filter.judge(read(spark, tables, "pages"), URL_RULES)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: the words that a mix of all sources takes from each document."""
    taken = mixing.copies(read(spark, tables, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ten nearest vectors of every hundredth one."""
    return vector_search.top_k(vector_search.quantized(read(spark, tables, "embeddings")), F.col("vec_id") % 100 == 0)


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document:
    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    found = decontaminate.overlap(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents that share three quarters of their five-word shingles."""
    return ngram_join.groups(read(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id")


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document, by a model of all but a held-out seventh of them:
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``."""
    docs = read(spark, tables, "documents")
    kept_out = held_out(F.col("doc_id"), 7, 2)
    model, counts = language_model.learn(docs.where(~kept_out))
    return language_model.score(docs, model, counts).select(
        "doc_id", kept_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def languages(spark: SparkSession, tables: str, examples: int = 20_000) -> DataFrame:
    """``doc_id, page_id, lang, probability`` of every document and every page.

    Texts are judged by profiles of at most ``examples`` labelled documents, chosen by a
    hash of their id. A document's source serves as its host; a page adds its declared
    language and its address. The other table's id is null.
    """
    docs, pages = read(spark, tables, "documents"), read(spark, tables, "pages")
    chosen = docs.where("lang is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples).distinct()
    profiles = language_id.learn(docs.join(F.broadcast(chosen), "doc_id"))  # ``examples`` ids at most
    none = F.lit(None).cast("string")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)
    pages = html_text.extract(pages.select("page_id", "url", "html", declared.alias("declared")), keep=("page_id", "url", "declared"))
    rows = docs.select("doc_id", F.lit(None).cast("bigint").alias("page_id"), "text", none.alias("declared"), F.col("source").alias("host")).unionByName(
        pages.select(F.lit(None).cast("bigint").alias("doc_id"), "page_id", "text", "declared", url_filter.host(F.col("url")).alias("host"))
    )
    return language_id.identify(rows, profiles, ("doc_id", "page_id"))


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """``lang, source, part, item, value, rank``: how the words of each source differ from the rest of its language."""
    return source_audit.audit(read(spark, tables, "documents"))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: ``doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans``.

    ``spans`` lists each as ``kind:start:end``; the digest covers those found by pattern.
    """
    found = secret_scan.find_secrets(read(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, secret_scan.KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def middle_filled(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as a fill-in-the-middle text:
    ``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256``."""
    made = fill_in_middle.fill_in_middle(read(spark, tables, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))
