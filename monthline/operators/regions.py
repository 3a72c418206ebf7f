"""Regions and the regions below them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.operators.insight import mean_above


def region_members(regions: DataFrame, folder: str) -> DataFrame:
    """Every region with itself and all regions below it: ``region_id``, ``member_id``.

    Each step joins the links found so far with themselves, so that a chain of any
    length needs only as many steps as its length has binary digits.  Links that
    form a loop make all its regions members of one another; the walk ends when a
    step finds nothing new.  A parent that is not in ``regions`` ends a chain.
    Steps are written under ``folder``, a new one.
    """
    spark = regions.sparkSession
    known = regions.select("region_id").distinct()
    links = regions.select(F.col("parent_id").alias("region_id"), F.col("region_id").alias("member_id")).join(known, "region_id", "left_semi")
    found, n, step = known.select("region_id", F.col("region_id").alias("member_id")).union(links).distinct(), -1, 0
    while True:
        found.write.parquet(f"{folder}/{step}")
        found = spark.read.parquet(f"{folder}/{step}")
        before, n, step = n, found.count(), step + 1
        if n == before:
            return found
        below = found.select(F.col("region_id").alias("member_id"), F.col("member_id").alias("below"))
        found = found.join(below, "member_id").select("region_id", F.col("below").alias("member_id")).distinct()


def region_rollup(view: DataFrame, members: DataFrame) -> DataFrame:
    """The dashboard's indicators averaged over each region's members, per date on which one has a row.

    Year-over-year inflation comes from each member's own history.  Means are
    unweighted, leave out NULLs and are rounded once.  Partial sums are built before
    the exchange, so a region with very many members costs no more than others.
    """
    rows = view.withColumnRenamed("region_id", "member_id").join(members, "member_id")
    return rows.groupBy("region_id", "obs_date").agg(
        F.count("*").alias("n_members"),
        F.count_if(F.col("is_recession") == 1).alias("n_in_recession"),
        *[mean_above(c).alias(c) for c in ("fed_funds_rate", "cpi_yoy", "unemployment")],
    )
