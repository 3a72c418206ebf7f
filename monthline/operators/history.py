"""Past values of the store: every version of an observation, and where it departs from its source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.catalog import START_OF_HISTORY
from monthline.functions.values import to_storage_decimal
from monthline.operators.incremental import KEY, PAIR, applied_rows, collapse_stored
from monthline.operators.wide import dashboard_view

DASHBOARD_VALUES = ["fed_funds_rate", "cpi_yoy", "unemployment", "is_recession"]


def revision_history(observations: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row per value that an observation has had: ``version`` (from 1), ``value``, ``valid_from`` and ``valid_to``.

    The stored value comes first, then those of the applied replies in the order
    in which they were fetched.  A value equal to the one before it (two NULLs are
    equal) adds no version; one that returns later does.  ``valid_from`` is the
    stored row's last update or the reply's fetch time; the current version has no
    ``valid_to``.

    Stored rows and replies meet in one aggregate by key, which is the only
    exchange.  What it gathers for a key is one small struct for each reply
    holding it, and stored keys that no reply touches pass as they are.
    """
    at = F.struct("fetched_at", "response_id")
    stored = observations.select(
        *KEY, F.struct("updated_at", "observation_id").alias("stored_at"), F.struct("value", F.col("updated_at").alias("since")).alias("stored"),
        F.lit(None).cast("struct<at: struct<fetched_at: timestamp_ntz, response_id: bigint>, value: decimal(12,4)>").alias("fetched"),
    )
    fetched = applied_rows(decisions).select(*KEY, F.struct(at.alias("at"), to_storage_decimal(F.col("value")).alias("value")).alias("fetched"))
    found = stored.unionByName(fetched, allowMissingColumns=True).groupBy(*KEY).agg(
        F.max_by("stored", "stored_at").alias("stored"), F.array_sort(F.collect_list("fetched")).alias("fetched")
    )
    later = F.transform("fetched", lambda x: F.struct(x["value"].alias("value"), x["at"]["fetched_at"].alias("since")))
    found = found.select(*KEY, F.when(F.col("stored").isNull(), later).otherwise(F.concat(F.array("stored"), later)).alias("all"))
    changed = F.filter("all", lambda x, i: (i == 0) | ~x["value"].eqNullSafe(F.try_element_at("all", F.greatest(i, F.lit(1)))["value"]))
    found = found.select(*KEY, changed.alias("versions")).select(*KEY, "versions", F.posexplode("versions"))
    return found.select(
        *KEY,
        (F.col("pos") + 1).alias("version"),
        F.col("col.value").alias("value"),
        F.col("col.since").alias("valid_from"),
        F.try_element_at("versions", F.col("pos") + 2)["since"].alias("valid_to"),
    )


def reconcile_store(observations: DataFrame, decisions: DataFrame, start_of_history: str = START_OF_HISTORY) -> DataFrame:
    """Keys on which the store and the source disagree: ``missing`` from the store, ``withdrawn`` by the source, or ``changed``.

    The source of a region and series is its latest fetched full history that a
    loader would apply; pairs without one are not judged.  Only the chosen
    replies' rows are unpacked, and only the stored rows of judged pairs are read
    into the comparison.
    """
    full = decisions.where((F.col("decision") == "loaded") & (F.size("clean") > 0) & (F.col("requested_start") == F.lit(dt.date.fromisoformat(start_of_history))))
    newest = full.groupBy(*PAIR).agg(F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("response_id"))
    source = applied_rows(full.join(newest.select("response_id"), "response_id", "left_semi"))
    source = source.select(*KEY, F.struct(to_storage_decimal(F.col("value")).alias("value")).alias("source"))
    stored = collapse_stored(observations.join(newest, PAIR, "left_semi")).select(*KEY, F.struct("value").alias("stored"))
    difference = F.when(F.col("stored").isNull(), "missing").when(F.col("source").isNull(), "withdrawn").otherwise("changed")
    return (
        source.join(stored, KEY, "full")
        .where(F.col("stored").isNull() | F.col("source").isNull() | ~F.col("source.value").eqNullSafe(F.col("stored.value")))
        .select(*KEY, difference.alias("difference"), F.col("source.value").alias("source_value"), F.col("stored.value").alias("stored_value"))
    )


def dashboard_as_of(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The dashboard table from the figures known at ``as_of``, with ``revised`` for rows that look different today.

    ``history`` holds every version of every observation, as
    :func:`revision_history` gives them; it is read twice, so it should be a
    written table.
    """
    moment = F.lit(as_of).cast("timestamp_ntz")
    known = history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    now = dashboard_view(history.where("valid_to is null")).select("region_id", "obs_date", F.struct(*DASHBOARD_VALUES).alias("now"))
    then = dashboard_view(known).join(now, ["region_id", "obs_date"], "left")
    same = F.col("now").isNotNull() & F.struct(*DASHBOARD_VALUES).eqNullSafe(F.col("now"))
    return then.select("region_id", "obs_date", *DASHBOARD_VALUES, (~same).alias("revised"))
