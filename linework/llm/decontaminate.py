"""Benchmark passages in training documents, by a positional inverted index.

A benchmark item is a row of windows of ten words. For each window its two rarest words
in the training texts are looked up: the index holds where these words stand. A word's
place less its place in the item is where the item would begin, so lists of places meet
on ``(document, item, beginning)``, and only there the text is compared word by word.

Everything is DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.common import sent_if_small, stored

WINDOW = 10
#: Everything between words; words are ASCII letters and digits and all non-ASCII characters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, BETWEEN), "")


def find_items(docs: DataFrame, items: DataFrame, slack: int = 0, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Occurrences of items in each document: ``<id_col>, n_words, found``.

    ``found`` holds ``(item_id, places)``: the places of the document's words inside an
    occurrence of one of the item's windows. Items of fewer than ten words are one window
    as a whole; those without words never occur. ``slack`` also finds windows whose words
    stand up to so many places from where the phrase has them, seen from the window's
    rarest word. Every row of ``docs`` gives one row; null texts have no words. Items
    with equal ids count separately here. Other columns are ignored.
    """
    item = items.select(F.col(item_id_col).cast("string").alias("item_id"), words(F.col(item_text_col)).alias("item_words")).distinct()
    item = stored(item.where(F.size("item_words") > 0).withColumn("item", F.xxhash64("item_id", "item_words")), "items")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("doc"))
    places = texts.select("doc", F.posexplode(words(F.col("text"))).alias("place", "word"))

    terms = item.select(F.explode("item_words").alias("word")).distinct()
    counts = places.select("word").join(sent_if_small(terms), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    length = F.least(F.size("item_words"), F.lit(WINDOW))
    begins = item.select("item", "item_words", F.explode(F.sequence(F.lit(0), F.size("item_words") - length)).alias("begin"))
    inside = begins.select("item", "begin", F.posexplode(F.slice("item_words", F.col("begin") + 1, WINDOW)).alias("nth", "word"))
    rarest = F.row_number().over(Window.partitionBy("item", "begin").orderBy(F.coalesce("n", F.lit(0)), "nth"))
    lists = 1 if slack else 2
    anchors = inside.join(counts, "word", "left").withColumn("rarity", rarest).where(F.col("rarity") <= lists)
    anchors = stored(anchors.select("word", "item", (F.col("begin") + F.col("nth")).alias("item_place")).distinct(), "anchors")

    index = stored(places.join(sent_if_small(anchors.select("word").distinct()), "word"), "postings")
    meet = (
        index.join(sent_if_small(anchors), "word")
        .groupBy("doc", "item", (F.col("place") - F.col("item_place")).alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(sent_if_small(item), "item")
        .where(F.col("n") >= F.least(F.lit(lists), F.size("item_words")))
        .groupBy("doc").agg(F.collect_list(F.struct("item_id", "item_words", "at")).alias("tries"))
    )
    rows = texts.join(meet, "doc", "left").select("id", "tries", words(F.col("text")).alias("words"))

    def occurrences(t: Column) -> Column:
        here = lambda x, i: F.coalesce(F.get("words", t["at"] + i) == x, F.lit(False))
        near = lambda x, i: F.array_contains(F.slice("words", F.greatest(t["at"] + i - slack, F.lit(0)) + 1, 2 * slack + 1), x)
        return F.transform(t["item_words"], near if slack else here)

    def hits(t: Column) -> Column:
        size = F.least(F.size(t["same"]), F.lit(WINDOW))
        starts = F.filter(F.sequence(F.lit(0), F.size(t["same"]) - size), lambda s: ~F.array_contains(F.slice(t["same"], s + 1, size), False))
        return F.flatten(F.transform(starts, lambda s: F.sequence(t["at"] + s, t["at"] + s + size - 1)))

    compared = F.transform("tries", lambda t: F.struct(t["item_id"].alias("item_id"), t["at"].alias("at"), occurrences(t).alias("same")))
    found = F.transform("compared", lambda t: F.struct(t["item_id"].alias("item_id"), F.array_distinct(hits(t)).alias("places")))
    return rows.select("id", F.size("words").cast("bigint").alias("n_words"), compared.alias("compared")).select(
        F.col("id").alias(id_col), "n_words", F.filter(F.coalesce(found, F.array()), lambda f: F.size(f["places"]) > 0).alias("found")
    )


def overlap(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids``: words inside occurrences, and the sorted ids of the items found.

    Takes the options of ``find_items``. Items that share an id count once.
    """
    places = F.array_distinct(F.flatten(F.col("found.places")))
    return find_items(docs, items, **options).select(
        options.get("id_col", "doc_id"), "n_words", F.size(places).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.filter("found.item_id", lambda i: i.isNotNull()))).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a passage of an item, all columns kept. Takes the options of ``find_items``."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    key = F.xxhash64(id_col, text_col)
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    hit = find_items(keyed, items, **{**options, "id_col": "key", "text_col": "text"}).where(F.size("found") > 0).select(F.col("key").alias("hit key")).distinct()
    return docs.join(sent_if_small(stored(hit, "contaminated")), key == F.col("hit key"), "left_anti")
