"""Series roles, default names and the declared schemas of the tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ENTITY = "region_id"
START_OF_HISTORY = "1950-01-01"


@dataclass(frozen=True)
class Roles:
    """Which stored series plays each part in the dashboard tables."""

    rate: str = "POLRATE"
    index: str = "CPIX"
    unemployment: str = "JOBLESS"
    flag: str = "RECIND"

    def wide_names(self) -> dict[str, str]:
        """Series id to the column name it takes in a wide table."""
        return {
            self.rate: "fed_funds_rate",
            self.index: "cpi_index",
            self.unemployment: "unemployment",
            self.flag: "is_recession",
        }


DEFAULT_ROLES = Roles()

OBSERVATIONS = T.StructType(
    [
        T.StructField("observation_id", T.LongType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("value", T.DecimalType(12, 4)),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("requested_start", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

INDICATOR_SERIES = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("series_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SERIES_RULES = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("min_rows", T.IntegerType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("region_id", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("region_level", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

CHART_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("year_lo", T.IntegerType()),
        T.StructField("year_hi", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "observations": OBSERVATIONS,
    "api_responses": API_RESPONSES,
    "indicator_series": INDICATOR_SERIES,
    "series_rules": SERIES_RULES,
    "regions": REGIONS,
    "chart_requests": CHART_REQUESTS,
}

# Column order of the stored fact table; loaders return exactly these.
STORE_COLUMNS = [f.name for f in OBSERVATIONS.fields]


def default_series(spark, roles: Roles = DEFAULT_ROLES):
    """The four series that the dashboard shows, for runs without a catalog table."""
    rows = [
        (roles.rate, "Policy interest rate", "Overnight rate set by the central bank", "Percent"),
        (roles.index, "Consumer price index", "Prices paid by urban households; inflation is its yearly change", "Index"),
        (roles.unemployment, "Unemployment rate", "Share of the labour force that seeks work", "Percent"),
        (roles.flag, "Recession indicator", "1 in a recession, 0 in an expansion", "Binary (0/1)"),
    ]
    return spark.createDataFrame([(*row, "Monthly", None) for row in rows], INDICATOR_SERIES)


def default_rules(spark, roles: Roles = DEFAULT_ROLES):
    """Quality rules of the four role series, for runs without a rules table.

    Each row is (series, minimum expected rows, lowest and highest allowed value,
    both inclusive): the policy rate 0 to 25, the price index 1 to 500,
    unemployment 0 to 100 and the recession flag 0 to 1, all expecting at least
    800 monthly rows.
    """
    rows = [
        (roles.rate, 800, 0.0, 25.0),
        (roles.index, 800, 1.0, 500.0),
        (roles.unemployment, 800, 0.0, 100.0),
        (roles.flag, 800, 0.0, 1.0),
    ]
    return spark.createDataFrame(rows, SERIES_RULES)
