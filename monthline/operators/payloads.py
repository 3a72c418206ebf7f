"""Landed API replies to typed observation rows.

A reply's observations all live in one row's ``body``, so every per-reply
decision (status, malformed dates, repeated dates, quality measures) is an
array expression evaluated inside that row: no shuffle, no Python.  The only
exchange is the de-duplication of replies landed twice, done before parsing
so that the parse runs spread over all shuffle partitions.

The body is parsed once into Spark's VARIANT form.  Values written as JSON numbers
are put in quotes first, so that their text stays as it was (``4.50``, ``1e3``).
Spark's JSON readers stop at the end of a document and ignore what follows, so a
body is read as the first item of a list with a known second one: text after the
document breaks the list, and the reply is ``not_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.functions.values import NUMERAL, iso_date, to_storage_decimal, trim_ascii_space

REPLY_COLUMNS = [
    "response_id",
    "region_id",
    "series_id",
    "requested_start",
    "fetched_at",
    "landed_at",
    "http_status",
    "error",
]

FAILED_STATUSES = ["no_body", "not_json", "not_object", "no_observations"]
BATCH_STATUSES = ["ok", "empty"]


def _reply_status(body: Column, doc: Column, observations: Column, plain: Column) -> Column:
    size = F.coalesce(*[F.when(x.isNotNull(), F.size(x)) for x in (observations, plain["observations"])])
    is_object = body.rlike(r"^[\t\n\r ]*\{")
    return (
        F.when(body.isNull(), F.lit("no_body"))
        .when(doc.isNull() & plain.isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(size.isNull(), F.lit("no_observations"))
        .when(size == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


NO_LIMIT = {"maxStringLen": str(2**31 - 1)}
END = "end-5f1c"
NUMBER_VALUE = r'("value"[ \t\r\n]*:[ \t\r\n]*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n]*[,}])'


def _with_document(responses: DataFrame) -> DataFrame:
    """Reply columns with the body, its numeric values quoted, as ``_body`` and its VARIANT list as ``_doc`` (NULL if not JSON)."""
    quoted = F.when(F.col("body").rlike(NUMBER_VALUE), F.regexp_replace("body", NUMBER_VALUE, '$1"$2"')).otherwise(F.col("body"))
    read = responses.select(*REPLY_COLUMNS, quoted.alias("_body"))
    read = read.withColumn("_list", F.try_parse_json(F.concat(F.lit("["), "_body", F.lit(f',"{END}"]'))))
    ends = (F.try_variant_get("_list", "$[1]", "string") == END) & F.try_variant_get("_list", "$[2]", "string").isNull()
    return read.select(*REPLY_COLUMNS, "_body", F.when(ends, F.col("_list")).alias("_doc"))


def _plain_observations(body: Column, doc: Column) -> Column:
    """The observations of an object that VARIANT rejects, as JSON texts.

    VARIANT limits the size of a document and of a string, and takes no
    repeated key; the plain JSON reader does neither.
    """
    options = {"columnNameOfCorruptRecord": "_corrupt", **NO_LIMIT}
    read = F.from_json(F.when(doc.isNull(), body), "observations array<string>, _corrupt string", options)
    items = F.from_json(F.when(doc.isNull(), F.concat(F.lit("["), body, F.lit(f',"{END}"]'))), "array<string>", NO_LIMIT)
    return F.when(read["_corrupt"].isNull() & (F.size(items) == 2) & (items[1] == END), read)


def _plain_element(e: Column, i: Column) -> Column:
    read = F.from_json(e, "date string, value string", NO_LIMIT)
    return F.struct(i.alias("pos"), read["date"].alias("date_text"), read["value"].alias("value_text"))


def _raw_element(e: Column, i: Column) -> Column:
    return F.struct(
        i.alias("pos"),
        F.try_variant_get(e, "$.date", "string").alias("date_text"),
        F.try_variant_get(e, "$.value", "string").alias("value_text"),
    )


def _typed_element(e: Column) -> Column:
    date_text = e["date_text"]
    trimmed = trim_ascii_space(e["value_text"])
    return F.struct(
        e["pos"].alias("pos"),
        date_text.alias("date_text"),
        e["value_text"].alias("value_text"),
        iso_date(date_text).alias("obs_date"),
        F.when(trimmed.rlike(NUMERAL), trimmed.try_cast("double")).alias("value"),
    )


def _with_status(e: Column) -> Column:
    date_text = e["date_text"]
    status = (
        F.when(date_text.isNull() | (date_text == F.lit("")), F.lit("missing"))
        .when(e["obs_date"].isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
    return F.struct(
        e["pos"].alias("pos"),
        date_text.alias("date_text"),
        e["value_text"].alias("value_text"),
        status.alias("date_status"),
        e["obs_date"].alias("obs_date"),
        e["value"].alias("value"),
    )


def _raw_elements(observations: Column, plain: Column) -> Column:
    """Elements as raw text, of whichever reading of a reply succeeded."""
    return F.coalesce(F.transform(observations, _raw_element), F.transform(plain, _plain_element))


def _elements(raw: Column) -> Column:
    """Typed elements, built in stages so that every pattern runs once per element
    (common subexpressions are not shared inside lambda functions)."""
    return F.transform(F.transform(raw, _typed_element), _with_status)


def reply_status(responses: DataFrame) -> DataFrame:
    """Status of every landed row (copies not removed), without materialising elements."""
    observations = F.try_variant_get(F.col("_doc"), "$[0].observations", "array<variant>")
    responses = _with_document(responses)
    plain = _plain_observations(F.col("_body"), F.col("_doc"))
    return responses.select(*REPLY_COLUMNS, _reply_status(F.col("_body"), F.col("_doc"), observations, plain).alias("status"))


def parse_replies(responses: DataFrame) -> DataFrame:
    """One row per distinct ``response_id`` with its status and typed elements.

    ``status`` is the first that applies of ``no_body``, ``not_json``,
    ``not_object``, ``no_observations``, ``empty`` and ``ok``.  ``elements`` is
    ``array<struct<pos, date_text, value_text, date_status, obs_date, value>>``
    in body order (NULL unless the status is ``empty`` or ``ok``), and
    ``has_malformed`` tells whether any element has a malformed date.

    When the result feeds several checks, write it once and read it back:
    Spark pushes filters on ``status`` into this projection, which would parse
    the JSON again for each predicate.
    """
    observations = F.try_variant_get(F.col("_doc"), "$[0].observations", "array<variant>")
    # Copies of a reply are identical, so any one may stand for it.  Removing
    # them first hash-partitions the replies by id, which also spreads the
    # parsing over all tasks however few files the replies were landed in.
    distinct = responses.select(*REPLY_COLUMNS, "body").dropDuplicates(["response_id"])
    # Columns of their own, so that each reading of a body happens once however often it is named.
    parsed = _with_document(distinct).withColumn("_plain", _plain_observations(F.col("_body"), F.col("_doc")))
    parsed = parsed.withColumn("_raw", _raw_elements(observations, F.col("_plain.observations")))
    parsed = parsed.select(
        *REPLY_COLUMNS,
        _reply_status(F.col("_body"), F.col("_doc"), F.col("_raw"), F.col("_plain")).alias("status"),
        _elements(F.col("_raw")).alias("elements"),
    )
    parsed = parsed.withColumn(
        "elements", F.when(F.col("status").isin(BATCH_STATUSES), F.col("elements"))
    )
    parsed = parsed.withColumn(
        "n_elements", F.when(F.col("status").isin(BATCH_STATUSES), F.size("elements"))
    ).withColumn(
        "has_malformed",
        F.coalesce(F.exists("elements", lambda e: e["date_status"] == F.lit("malformed")), F.lit(False)),
    )
    return parsed


def validate_payloads(replies: DataFrame) -> DataFrame:
    """Status of each reply before any row is read from it."""
    return replies.select(
        "response_id", "region_id", "series_id", "http_status", "status", "n_elements", "error"
    )


def parse_payloads(replies: DataFrame) -> DataFrame:
    """One row per element of every ``ok`` reply, with raw date and value text and 0-based position."""
    return replies.where(F.col("status") == "ok").select(
        "response_id", "region_id", "series_id", F.inline("elements")
    ).select("response_id", "pos", "region_id", "series_id", "date_text", "value_text")


def coerce_value(replies: DataFrame) -> DataFrame:
    """Raw value text next to its number; junk and the missing marker become NULL."""
    return replies.where(F.col("status") == "ok").select(
        "response_id", F.inline("elements")
    ).select("response_id", "pos", "value_text", "value")


def parse_obs_date(replies: DataFrame) -> DataFrame:
    """Raw date text, its status (``missing``/``ok``/``malformed``), the date and the reply's failure flag."""
    return replies.where(F.col("status") == "ok").select(
        "response_id", F.col("has_malformed").alias("response_failed"), F.inline("elements")
    ).select("response_id", "pos", "date_text", "date_status", "obs_date", "response_failed")


def usable(replies: DataFrame) -> Column:
    return (F.col("status") == F.lit("ok")) & ~F.col("has_malformed")


def clean_elements(elements: Column) -> Column:
    """Elements of a usable reply that carry a date."""
    return F.filter(elements, lambda e: e["date_status"] == F.lit("ok"))


def with_clean(replies: DataFrame) -> DataFrame:
    """Adds ``clean``: the dated elements of a reply without malformed dates (empty array otherwise)."""
    return replies.withColumn(
        "clean",
        F.when(
            F.col("status").isin(BATCH_STATUSES) & ~F.col("has_malformed"),
            F.coalesce(clean_elements(F.col("elements")), F.array()),
        ),
    )


def clean_observations(replies: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed long rows: one per dated element of each usable reply.

    ``extra`` names reply columns to carry along (for example ``fetched_at``).
    Repeated dates stay; the loaders decide what to do with them.
    """
    return replies.where(usable(replies)).select(
        "response_id", "region_id", "series_id", *extra, F.inline(clean_elements(F.col("elements")))
    ).select("response_id", "pos", "region_id", "series_id", "obs_date", "value", *extra)


def since_start_date(replies: DataFrame) -> DataFrame:
    """Clean rows dated on or after the start date their reply was requested from."""
    rows = clean_observations(replies, extra=("requested_start",))
    return rows.where(F.col("obs_date") >= F.col("requested_start")).drop("requested_start")


def keep_last_per_date(df: DataFrame, column: str) -> DataFrame:
    """Replace the dated elements in ``column`` by the last element per date in reply order.

    Done inside each row's array: sort the elements by (date, position), lay the
    array beside itself moved by one element, and keep an element when the next one
    has another date.  One pass over the sorted array, so the work grows with a
    reply's length; no shuffle is needed.  The result is ordered by date.
    """
    by_date = F.transform(
        F.col(column), lambda e: F.struct(e["obs_date"].alias("d"), e["pos"].alias("p"), e.alias("e"))
    )

    def last_of_each(by_date: Column) -> Column:
        following = F.slice(by_date, F.lit(2), F.size(by_date))
        beside = F.zip_with(by_date, following, lambda x, y: F.struct(x["e"].alias("e"), y["d"].alias("next_date")))
        return F.filter(beside, lambda t: t["e"].isNotNull() & ~t["next_date"].eqNullSafe(t["e"]["obs_date"]))

    # A list of one, so that the sorted array is built once however often it is named.
    last = F.flatten(F.transform(F.array(F.array_sort(by_date)), last_of_each))
    return df.withColumn(column, F.transform(last, lambda t: t["e"]))


def dedupe_batch_keep_last(replies: DataFrame) -> DataFrame:
    """Clean rows with a repeated date reduced to the last element per date in reply order."""
    rows = replies.where(usable(replies)).select(
        "response_id", "region_id", "series_id", clean_elements(F.col("elements")).alias("clean")
    )
    return keep_last_per_date(rows, "clean").select(
        "response_id", "region_id", "series_id", F.inline("clean")
    ).select("response_id", "obs_date", "pos", "region_id", "series_id", "value")


def storage_values(replies: DataFrame) -> DataFrame:
    """Clean non-null values next to their stored decimal and an overflow flag."""
    rows = clean_observations(replies).where(F.col("value").isNotNull())
    stored = to_storage_decimal(F.col("value"))
    return rows.select(
        "response_id", "pos", "value", stored.alias("stored"), stored.isNull().alias("overflow")
    )
