"""Tables with more rows than one task should hold: same results, and tasks that hold few rows each."""

from __future__ import annotations

from pyspark.sql import functions as F

from linework.operators.dedup import drop_repeated_rows
from linework.operators.history import best_row
from linework.plans.landing import repeated_loads


def most_input_partitions(df):
    """The numbers of partitions that the plan of ``df`` fixes for its rows."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "RepartitionByExpression" in line]


def test_best_row_of_a_hot_key_is_found_over_many_tasks(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("k"), (F.col("id") % 700).alias("time"), F.col("id").cast("string").alias("src")
    )
    few, many = (best_row(rows, "k", ["time", "src"], ["src", "time"], rows_per_task=n) for n in (5000, 100))
    assert not most_input_partitions(few)
    assert len(most_input_partitions(many)) == 2 and all(", 30" in line for line in most_input_partitions(many))
    found = sorted(map(str, many.collect()))
    assert found == sorted(map(str, few.collect())) and len(found) == 1001
    assert many.where("k IS NULL").first()["src"] == "2099"


def test_repeated_loads_are_counted_over_many_tasks(spark):
    once = spark.range(2000).select((F.col("id") % 2).cast("string").alias("src"), F.col("id").alias("offset"))
    counted = repeated_loads(once.union(once.where("src = '1'")), rows_per_task=100)
    assert [", 30" in line for line in most_input_partitions(counted)] == [True]
    assert [tuple(r) for r in counted.collect()] == [("1", 2000, 1000, 2)]


def test_repeated_rows_are_dropped_over_many_tasks(spark):
    rows = spark.range(1500).select(F.col("id").alias("offset"), F.when(F.col("id") % 2 == 0, "x").alias("written.at"))
    cleaned = drop_repeated_rows(rows.union(rows), rows_per_task=100)
    assert [", 30" in line for line in most_input_partitions(cleaned)] == [True]
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, rows.collect()))
