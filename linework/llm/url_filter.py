"""URL filter: hand-written rules, and gradient-boosted trees for the URLs that no rule fits.

The URLs that a rule fits are the labelled examples. The trees see lexical features only:
length, depth, digit ratio, entropy, parameter counts and how often the address suffix
was blocked among the examples. Everything is DataFrame expressions and Spark ML.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A verdict, a host and the beginning of a path.
Rule = tuple[str, str, str]
LOWER = (string.ascii_uppercase, string.ascii_lowercase)
SYMBOLS = string.ascii_lowercase + string.digits + "-./_%=&"
PLACE = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """The host after the first ``://`` in lower case; empty for null and for other texts."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PLACE, 1), *LOWER)


def path(url: Column) -> Column:
    """The path up to the query or fragment; empty for null and for texts without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PLACE, 2)


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits the host or a domain above it, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Lexical features of a URL as doubles."""
    url = F.translate(F.coalesce(url, F.lit("")), *LOWER)
    length = F.greatest(F.length(url), F.lit(1)).cast("double")
    shares = [(F.length(url) - F.length(F.replace(url, F.lit(c), F.lit("")))) / length for c in SYMBOLS]
    columns = {
        "length": F.length(url),
        "host_length": F.length(host),
        "labels": F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))),
        "hyphens": F.length(host) - F.length(F.replace(host, F.lit("-"), F.lit(""))),
        "depth": F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "entropy": -sum((F.when(s > 0, s * F.log2(s)).otherwise(0.0) for s in shares), F.lit(0.0)),
        "parameters": F.length(F.regexp_replace(url, "[^=]", "")),
        "secure": url.startswith("https"),
    }
    return {name: column.cast("double") for name, column in columns.items()}


def judge(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
          examples: int = 20_000, trees: int = 10) -> DataFrame:
    """``<id_col>, host, path, rule, verdict, score`` of every row; other columns are ignored.

    The trees learn from at most ``examples`` URLs with a rule, chosen by a hash, and
    ``score`` is their probability that the URL is to be blocked. Null URLs are judged as
    empty ones. Without examples of both verdicts, URLs without a rule are allowed and
    their score is null.
    """
    url = F.col("url")
    places = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("*", host(url).alias("host"), path(url).alias("path"))
    numbers = features(url, F.col("host"), F.col("path"))
    suffix = F.substring_index("host", ".", -1)
    rows = places.select("id", "host", "path", rule_for(F.col("host"), F.col("path"), rules).alias("fit"), suffix.alias("suffix"), *(c.alias(n) for n, c in numbers.items()))
    known = (
        rows.where("fit is not null").withColumn("blocked", (F.col("fit.verdict") == "block").cast("double"))
        .orderBy(F.xxhash64("id", "host", "path"), "id").limit(examples)
        .select("suffix", "blocked", *numbers).persist()
    )
    try:
        seen = known.groupBy("suffix").agg(F.sum("blocked").alias("b"), F.count(F.lit(1)).alias("n")).collect()  # ``examples`` rows at most
        total, blocked = sum(r["n"] for r in seen), sum(r["b"] for r in seen)
        if not 0 < blocked < total:
            return rows.select(F.col("id").alias(id_col), "host", "path", "fit.rule", F.coalesce("fit.verdict", F.lit("allow")).alias("verdict"), F.lit(None).cast("double").alias("score"))
        base = blocked / total
        rates = known.sparkSession.createDataFrame([(r["suffix"], (r["b"] + 5 * base) / (r["n"] + 5)) for r in seen], "suffix string, suffix_rate double")
        assemble = VectorAssembler(inputCols=[*numbers, "suffix_rate"], outputCol="features")
        # One row per suffix among the bounded examples.
        with_rate = lambda df: assemble.transform(df.join(F.broadcast(rates), "suffix", "left").fillna(base, ["suffix_rate"]))
        model = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=4, seed=7).fit(with_rate(known))
    finally:
        known.unpersist()
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(with_rate(rows)).withColumn("score", vector_to_array("probability")[1])
    verdict = F.coalesce("fit.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.select(F.col("id").alias(id_col), "host", "path", "fit.rule", verdict.alias("verdict"), "score")
