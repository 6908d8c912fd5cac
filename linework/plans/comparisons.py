"""Two tables side by side: what is new, gone or changed in one against the other.

Each pair of tables is put into one, with a column for either side, and reduced by a single
aggregation. That gives what a full outer join of the two reduced tables would, with one
shuffle instead of two and no join that a frequent key could slow down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.numbers import pair_or_null
from linework.operators.inbox import accepted_rows
from linework.operators.parse import parse_counts
from linework.operators.tokenize import tokenize
from linework.plans.inbox import INBOX_PLACES_SQL, inbox_table
from linework.plans.pairs import PAIRS_SQL, pairs
from linework.plans.words import COUNTS, MERGE_WORD_COUNTS_SQL, WORD_COUNT_SQL, text_table
from linework.sources.lines import read_line_table
from linework.sources.tables import write_table


def side_by_side(left: DataFrame, right: DataFrame, key: str, names: tuple[str, str], reduce) -> DataFrame:
    """``(key, names...)``: the second column of either table reduced by key, NULL where a table lacks it."""
    columns = []
    for table, own in ((left, names[0]), (right, names[1])):
        value = F.col(table.columns[1])
        columns.append(table.select(key, *[(value if name == own else F.lit(None)).cast("bigint").alias(name) for name in names]))
    return columns[0].unionByName(columns[1]).groupBy(key).agg(*[reduce(name).cast("bigint").alias(name) for name in names])


def compared_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, cnt_before, cnt_now, share_before, share_now)``: the text table's words against the merged counts of earlier runs."""
    words = tokenize(text_table(spark, tables_dir).select("line"), "line", keep=[]).withColumn("cnt", F.lit(1))
    earlier = parse_counts(read_line_table(spark, tables_dir, COUNTS).select("line"))
    counts = side_by_side(earlier, words, "word", ("cnt_before", "cnt_now"), F.sum).na.fill(0)
    totals = counts.select(F.struct(F.sum("cnt_before").alias("cnt_before"), F.sum("cnt_now").alias("cnt_now"))).scalar()
    share = lambda name: (F.col(name) / F.nullif(totals[name], F.lit(0))).alias(name.replace("cnt", "share"))
    return counts.select("word", "cnt_before", "cnt_now", share("cnt_before"), share("cnt_now"))


def upload_minimums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, old_min, upload_min, min_v, status)``: the smallest value of each key with the accepted uploads merged in.

    ``status`` is ``new`` for a key that only uploads have, ``lower`` where they bring a
    smaller value, else ``same``. One malformed line keeps a whole upload out.
    """
    k, v = pair_or_null("line")
    uploads = accepted_rows(inbox_table(spark, tables_dir), ("pairs",)).select(k.alias("k"), v.alias("v"))
    lows = side_by_side(pairs(spark, tables_dir), uploads, "k", ("old_min", "upload_min"), F.min)
    status = F.when(F.col("old_min").isNull(), "new").when(F.col("upload_min") < F.col("old_min"), "lower").otherwise("same")
    return lows.select("k", "old_min", "upload_min", F.least("old_min", "upload_min").alias("min_v"), status.alias("status"))


def write_merged_minimums(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write ``(k, min_v)`` with the accepted uploads merged in. A smaller value stays smaller, so merging twice changes nothing."""
    write_table(upload_minimums(spark, tables_dir).select("k", "min_v"), path)


# Reference SQL (DuckDB, tables registered as views under their own names) stating what
# these queries return; the tests compare each query with it.

COMPARED_WORD_COUNTS_SQL = f"""
WITH now AS ({WORD_COUNT_SQL}), before AS ({MERGE_WORD_COUNTS_SQL}),
both_sides AS (
  SELECT coalesce(b.word, n.word) AS word, coalesce(b.cnt, 0) AS cnt_before, coalesce(n.cnt, 0) AS cnt_now
  FROM before b FULL JOIN now n ON b.word = n.word)
SELECT word, cnt_before, cnt_now, CAST(cnt_before AS DOUBLE) / nullif((SELECT sum(cnt) FROM before), 0) AS share_before,
       CAST(cnt_now AS DOUBLE) / nullif((SELECT sum(cnt) FROM now), 0) AS share_now
FROM both_sides
"""

UPLOAD_MINIMUMS_SQL = f"""
WITH old AS ({PAIRS_SQL} SELECT k, min(v) AS old_min FROM kv GROUP BY k),
uploads AS ({INBOX_PLACES_SQL}
  SELECT CAST(string_split(line, chr(9))[1] AS BIGINT) AS k, min(CAST(string_split(line, chr(9))[2] AS BIGINT)) AS upload_min
  FROM checked WHERE kind = 'pairs' AND src NOT IN (SELECT src FROM checked WHERE bad) GROUP BY 1)
SELECT coalesce(o.k, u.k) AS k, old_min, upload_min, least(old_min, upload_min) AS min_v,
       CASE WHEN old_min IS NULL THEN 'new' WHEN upload_min < old_min THEN 'lower' ELSE 'same' END AS status
FROM old o FULL JOIN uploads u ON o.k = u.k
"""
