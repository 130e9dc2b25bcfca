"""Tests for partitioning of product recommendation candidates."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ordertrail.learning import recommendations


def test_candidates_are_aggregated_in_bounded_partitions_after_shuffle(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_TASK", 1_000, raising=False)
    lines = spark.range(1_000).selectExpr(
        "string(id) customer_id", "string(id % 25) product_id"
    )
    rules = spark.range(25 * 25).selectExpr(
        "string(id div 25) given", "string(id % 25) product_id", "0.5d confidence"
    )
    candidates = recommendations._candidates(lines, rules, limit=1)
    candidates.explain()
    assert "partial_count" in capsys.readouterr().out.partition("Exchange")[0]
    partition_sizes = (
        candidates.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 24_000 and max_partition_rows <= 1_000
