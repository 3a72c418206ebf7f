"""Runs of a 0/1 flag turned into half-open date intervals.

Two windows over the same entity partitioning: the first marks the rows where
the flag switches, the second pairs each switch-on with the next switch-off.
Only the switch rows reach the second window, and Spark reuses the first
window's partitioning, so there is one exchange in total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.catalog import ENTITY


def flag_runs(
    wide: DataFrame, flag: str = "is_recession", keys: Sequence[str] = (ENTITY,)
) -> DataFrame:
    """Every maximal run of rows with ``flag = 1``, open or closed.

    Returns ``keys, start_date, end_date, n_rows``.  ``end_date`` is the date of
    the first row after the run and NULL when the run reaches the entity's last
    row; ``n_rows`` counts the run's rows.  NULL and any value other than 1 end
    a run.
    """
    w = Window.partitionBy(*keys).orderBy("obs_date")
    on = F.coalesce(F.col(flag) == F.lit(1), F.lit(False))
    marked = (
        wide.select(*keys, "obs_date", on.alias("on"))
        .withColumn("rn", F.row_number().over(w))
        .withColumn("prev_on", F.lag("on", 1, False).over(w))
    )
    switches = marked.where(F.col("on") != F.col("prev_on"))
    return (
        switches.withColumn("end_date", F.lead("obs_date").over(w))
        .withColumn("end_rn", F.lead("rn").over(w))
        .where(F.col("on"))
        .select(
            *keys,
            F.col("obs_date").alias("start_date"),
            "end_date",
            (F.col("end_rn") - F.col("rn")).alias("n_rows"),
        )
    )


def flag_episodes(
    wide: DataFrame,
    flag: str = "is_recession",
    keys: Sequence[str] = (ENTITY,),
    include_open: bool = False,
) -> DataFrame:
    """Closed runs as ``[start_date, end_date)``; with ``include_open`` the last open run too."""
    runs = flag_runs(wide, flag, keys)
    if not include_open:
        runs = runs.where(F.col("end_date").isNotNull())
    return runs.select(*keys, "start_date", "end_date")


def episode_summary(
    wide: DataFrame, flag: str = "is_recession", keys: Sequence[str] = (ENTITY,)
) -> DataFrame:
    """Per entity: number of closed episodes, rows inside them, first start and last end.

    The rows inside an episode are counted from row numbers, not by joining
    the episodes back to the rows, so there is no range join.
    """
    closed = flag_runs(wide, flag, keys).where(F.col("end_date").isNotNull())
    per_entity = closed.groupBy(*keys).agg(
        F.count("*").alias("n_episodes"),
        F.sum("n_rows").alias("n_rows"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
    )
    entities = wide.select(*keys).distinct()
    return entities.join(per_entity, list(keys), "left").select(
        *keys,
        F.coalesce(F.col("n_episodes"), F.lit(0)).cast("bigint").alias("n_episodes"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "first_start",
        "last_end",
    )
