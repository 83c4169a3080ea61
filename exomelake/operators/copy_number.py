"""Deletions and duplications of exons, from read depth compared across the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETION, DUPLICATION = 0.75, 1.25


def depth_ratios(depths: DataFrame) -> DataFrame:
    """``depths`` with ``ratio``: the region's share of the sample's depth, over the median of this share in the cohort.

    ``depths`` has one row for each sample and region with its ``depth_sum``. Samples
    without any depth, and regions that half of the samples don't cover, are left out.
    """
    region = ["chrom", "start", "stop"]
    totals = depths.groupBy("sample_id").agg(F.sum("depth_sum").alias("total")).where("total > 0")
    shares = depths.join(totals, "sample_id").withColumn("share", F.col("depth_sum") / F.col("total")).drop("total")
    expected = shares.groupBy(*region).agg(F.median("share").alias("expected")).where("expected > 0")
    return shares.join(expected, region).withColumn("ratio", F.col("share") / F.col("expected")).drop("share", "expected")


def altered_runs(ratios: DataFrame, min_regions: int = 3) -> DataFrame:
    """(sample_id, chrom, start, stop, state, regions, mean_ratio): runs of neighbouring regions in one altered state."""
    state = F.when(F.col("ratio") < DELETION, "deletion").when(F.col("ratio") > DUPLICATION, "duplication").otherwise("normal")
    order = Window.partitionBy("sample_id", "chrom").orderBy("start", "stop")
    marked = ratios.withColumn("state", state)
    changed = F.when(F.lag("state").over(order) == F.col("state"), 0).otherwise(1)
    marked = marked.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.where("state != 'normal'").groupBy("sample_id", "chrom", "run", "state").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.count("*").cast("int").alias("regions"), F.avg("ratio").alias("mean_ratio")
    )
    return runs.where(F.col("regions") >= min_regions).select("sample_id", "chrom", "start", "stop", "state", "regions", "mean_ratio")
