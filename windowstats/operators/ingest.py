"""Validation and routing of raw messages.

``classify_payloads`` is the one ingestion pass: it decodes each payload,
checks that it is exactly one JSON object, extracts and coerces ``id``,
``timestamp`` and ``value``, and names the first check a message fails.
Every public operator of this module is a projection or filter of it, so a
job that needs several of them parses each payload once.

The checks run in this order; the first failure decides the class:

1. payload not strict UTF-8                        -> UnicodeDecodeError
2. not exactly one JSON document                   -> JSONDecodeError
3. top level not an object                         -> TypeError
4. ``id`` missing, then ``timestamp`` missing       -> KeyError
5. ``timestamp`` not a string                      -> TypeError
6. ``timestamp`` text not an accepted ISO-8601 form -> ValueError
7. ``value`` missing                               -> KeyError
8. ``id`` or ``value`` null or not convertible      -> ValidationError
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowstats.functions.payload import (
    coerce_double,
    coerce_long,
    decode_utf8,
    document_ok,
    document_root,
    field,
    first_char,
    top_kind,
    variant_kind,
    wrap_document,
)
from windowstats.functions.timestamps import instant, wall_clock
from windowstats.schemas import DEAD_LETTER_COLUMNS, PARSED_COLUMNS

CLASSIFIED_COLUMNS = [
    "utf8_ok",
    "text",
    "json_ok",
    "top_kind",
    "has_id",
    "has_timestamp",
    "has_value",
    "ts_is_text",
    "event_time",
    "id",
    "value",
    "exception_type",
    "exception_message",
]

# Python's wording for subscripting a non-object top-level value by a key.
_NOT_SUBSCRIPTABLE = {
    "array": "list indices must be integers or slices, not str",
    "string": "string indices must be integers, not 'str'",
    "number": "'float' object is not subscriptable",
    "boolean": "'bool' object is not subscriptable",
    "null": "'NoneType' object is not subscriptable",
}


def _by_kind(kind: Column, texts: dict[str, str]) -> Column:
    result = None
    for name, text in texts.items():
        result = (F.when if result is None else result.when)(kind == name, F.lit(text))
    return result


def _field_error(name: str, raw: Column, coerced: Column, kind: str) -> Column:
    reason = F.when(
        F.is_variant_null(raw), F.lit("none is not an allowed value (type=type_error.none.not_allowed)")
    ).otherwise(F.lit(f"value is not a valid {kind} (type=type_error.{kind})"))
    return F.when(coerced.isNull(), F.concat(F.lit(f"{name}\n  "), reason))


_FIELDS = ("id", "timestamp", "value")
#: Outcomes that need all parsing stages, and the stages (by position) after which their code is cut.
_LATE_COLUMNS = {"event_time", "id", "value", "exception_type", "exception_message"}
_CUT_AFTER = (5, 8)


@functools.lru_cache(maxsize=None)
def _stages(payload: str, naive_tz: str) -> tuple[tuple[Column, ...], ...]:
    """The columns of each parsing stage, after the input columns it keeps.

    Stage by stage, so each expensive expression is evaluated once per row:
    the optimizer does not merge a stage into the next when that would repeat
    a costly expression.  The expressions depend only on the payload column's
    name and ``naive_tz``, not on the input, so they are built once per
    process; building them takes thousands of calls into the JVM.
    """
    c = F.col
    is_object = c("top_kind") == "object"
    fields = [c(f"_{k}") for k in _FIELDS]
    decoded = (decode_utf8(c(payload)).alias("text"),)
    parsed = (c("text"), wrap_document(c("text")).alias("_doc"))
    checked = (
        c("text"),
        c("text").isNotNull().alias("utf8_ok"),
        F.coalesce(document_ok(c("_doc")), F.lit(False)).alias("json_ok"),
        document_root(c("_doc")).alias("_root"),
    )
    first = (c("text"), c("utf8_ok"), c("json_ok"), F.when(c("json_ok"), first_char(c("text"))).alias("_first"), c("_root"))
    kind = (c("text"), c("utf8_ok"), c("json_ok"), F.when(c("json_ok"), top_kind(c("_first"))).alias("top_kind"), c("_root"))
    head = (c("text"), c("utf8_ok"), c("json_ok"), c("top_kind"))
    extracted = (*head, *[F.when(is_object, field(c("_root"), k)).alias(f"_{k}") for k in _FIELDS])
    schemas = (*head, *fields, *[F.schema_of_variant(c(f"_{k}")).alias(f"_{k}_schema") for k in _FIELDS])
    kinds = (*head, *fields, *[variant_kind(c(f"_{k}_schema")).alias(f"_{k}_kind") for k in _FIELDS])
    coerced = (
        *head,
        *[F.when(is_object, c(f"_{k}").isNotNull()).alias(f"has_{k}") for k in _FIELDS],
        F.when(c("_timestamp").isNotNull(), c("_timestamp_kind") == "string").alias("ts_is_text"),
        F.when(c("_timestamp_kind") == "string", F.try_variant_get(c("_timestamp"), "$", "string")).alias("_ts_text"),
        coerce_long(c("_id"), c("_id_kind")).alias("id"),
        coerce_double(c("_value"), c("_value_kind")).alias("value"),
        c("_id"),
        c("_value"),
    )
    carried = (*head, *[c(f"has_{k}") for k in _FIELDS], c("ts_is_text"), c("_ts_text"), c("id"), c("value"), c("_id"), c("_value"))
    clocked = (*carried, wall_clock(c("_ts_text")).alias("_wall"))
    timed = (*carried, instant(c("_ts_text"), c("_wall"), naive_tz).alias("event_time"))

    exception_type = (
        F.when(~c("utf8_ok"), F.lit("UnicodeDecodeError"))
        .when(~c("json_ok"), F.lit("JSONDecodeError"))
        .when(~is_object, F.lit("TypeError"))
        .when(~c("has_id") | ~c("has_timestamp"), F.lit("KeyError"))
        .when(~c("ts_is_text"), F.lit("TypeError"))
        .when(c("event_time").isNull(), F.lit("ValueError"))
        .when(~c("has_value"), F.lit("KeyError"))
        .when(c("id").isNull() | c("value").isNull(), F.lit("ValidationError"))
    )
    id_error = _field_error("id", c("_id"), c("id"), "integer")
    value_error = _field_error("value", c("_value"), c("value"), "float")
    errors = F.when(id_error.isNotNull() & value_error.isNotNull(), F.lit("2 validation errors")).otherwise(
        F.lit("1 validation error")
    )
    stripped = F.regexp_replace(c("text"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    exception_message = (
        F.when(~c("utf8_ok"), F.lit("'utf-8' codec can't decode the payload: invalid byte sequence"))
        .when(
            ~c("json_ok"),
            F.when(c("text").startswith("\ufeff"), F.lit("Unexpected UTF-8 BOM (decode using utf-8-sig)"))
            .when(stripped == "", F.lit("Expecting value: line 1 column 1 (char 0)"))
            .otherwise(F.lit("payload is not exactly one JSON document")),
        )
        .when(~is_object, _by_kind(c("top_kind"), _NOT_SUBSCRIPTABLE))
        .when(~c("has_id"), F.lit("'id'"))
        .when(~c("has_timestamp"), F.lit("'timestamp'"))
        .when(~c("ts_is_text"), F.lit("fromisoformat: argument must be str"))
        .when(
            c("event_time").isNull(),
            F.concat(F.lit("Invalid isoformat string: '"), c("_ts_text"), F.lit("'")),
        )
        .when(~c("has_value"), F.lit("'value'"))
        .when(
            c("id").isNull() | c("value").isNull(),
            F.concat_ws("\n", F.concat(errors, F.lit(" for a reading")), id_error, value_error),
        )
    )
    outcome = (
        *[c(name) for name in CLASSIFIED_COLUMNS[:-2]],
        exception_type.alias("exception_type"),
        exception_message.alias("exception_message"),
    )
    return decoded, parsed, checked, first, kind, extracted, schemas, kinds, coerced, clocked, timed, outcome


def _apart(staged: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``staged``, computed apart from what follows.

    Generate is a barrier for filter push-down: without it the optimizer copies
    the whole parse into every later filter on these columns.  What follows also
    gets a generated method of its own.  The JVM only interprets methods of over
    8,000 bytes, and the whole parse in one method is longer than that.
    """
    return staged.select(F.inline(F.array(F.struct(*columns))))


def classify_payloads(
    df: DataFrame,
    columns: list[str] | None = None,
    payload: str = "payload",
    naive_tz: str = "UTC",
) -> DataFrame:
    """Add the outcome of every validation step to each message.

    ``columns`` names the output: any input column and any of
    ``CLASSIFIED_COLUMNS`` (default: all of both).  Asking only for what is
    needed lets Spark prune the scan and skip unneeded expressions.
    ``exception_type`` is null for a valid message.  Times written without an
    offset are read as wall-clock time in ``naive_tz``.
    """
    names = [c for c in df.columns if columns is None or c in columns or c == payload]
    out_cols = columns or [c for c in df.columns] + CLASSIFIED_COLUMNS
    cuts = _CUT_AFTER if _LATE_COLUMNS.intersection(out_cols) else ()
    staged = df
    for i, stage in enumerate(_stages(payload, naive_tz)):
        staged = staged.select(*names, *stage)
        if i in cuts:
            staged = _apart(staged, staged.columns)
    return _apart(staged, out_cols)


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Per message: whether the payload is strict UTF-8, and its text if so."""
    return classify_payloads(messages, ["seq", "utf8_ok", "text"])


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Per message: whether it is exactly one JSON document, and its top-level kind."""
    return classify_payloads(messages, ["seq", "json_ok", "top_kind"])


def required_fields(messages: DataFrame) -> DataFrame:
    """Per JSON-object message: which of id, timestamp and value are present."""
    classified = classify_payloads(messages, ["seq", "top_kind", "has_id", "has_timestamp", "has_value"])
    return classified.where(F.col("top_kind") == "object").drop("top_kind")


def event_times(messages: DataFrame, naive_tz: str = "UTC") -> DataFrame:
    """Per JSON-object message with a timestamp key: is it text, and its instant."""
    classified = classify_payloads(
        messages, ["seq", "has_timestamp", "ts_is_text", "event_time"], naive_tz=naive_tz
    )
    return classified.where(F.col("has_timestamp")).select("seq", "ts_is_text", "event_time")


def coerced_fields(messages: DataFrame) -> DataFrame:
    """Per JSON-object message: id and value under the lenient typing rules."""
    classified = classify_payloads(messages, ["seq", "top_kind", "id", "value"])
    return classified.where(F.col("top_kind") == "object").select("seq", "id", "value")


def valid_readings(classified: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """From a classified frame: the messages that passed every check."""
    return classified.where(F.col("exception_type").isNull()).select(*(columns or PARSED_COLUMNS))


def rejected_messages(classified: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """From a classified frame: the failed messages, original bytes and reason."""
    element = F.make_valid_utf8(F.col("payload").cast("string")).alias("element")
    cols = columns or DEAD_LETTER_COLUMNS
    return classified.where(F.col("exception_type").isNotNull()).select(
        *[element if c == "element" else F.col(c) for c in cols]
    )


def without_valid_payloads(classified: DataFrame) -> DataFrame:
    """Classified messages with the payload of dead letters only, to be kept while outputs are written."""
    payload = F.when(F.col("exception_type").isNotNull(), F.col("payload"))
    return classified.withColumn("payload", payload)


def parse_messages(
    messages: DataFrame, columns: list[str] | None = None, naive_tz: str = "UTC"
) -> DataFrame:
    """Valid messages as typed readings with their envelope columns."""
    cols = columns or [c for c in PARSED_COLUMNS if c in messages.columns or c in CLASSIFIED_COLUMNS]
    classified = classify_payloads(messages, cols + ["exception_type"], naive_tz=naive_tz)
    return valid_readings(classified, cols)


def dead_letters(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Invalid messages with the class and text of the first failing check."""
    cols = columns or [c for c in DEAD_LETTER_COLUMNS if c in messages.columns or c in CLASSIFIED_COLUMNS or c == "element"]
    needed = [c for c in cols if c != "element"] + ["payload", "exception_type"]
    classified = classify_payloads(messages, list(dict.fromkeys(needed)))
    return rejected_messages(classified, cols)


def route_messages(messages: DataFrame) -> DataFrame:
    """Every message once, tagged 'valid' or 'dead' with the error class."""
    classified = classify_payloads(messages, ["seq", "exception_type"])
    route = F.when(F.col("exception_type").isNull(), F.lit("valid")).otherwise(F.lit("dead"))
    return classified.select("seq", route.alias("route"), "exception_type")


def split_messages(
    messages: DataFrame,
    reading_columns: list[str] | None = None,
    dead_columns: list[str] | None = None,
    naive_tz: str = "UTC",
) -> tuple[DataFrame, DataFrame]:
    """Valid readings and dead letters from one shared classification.

    Both outputs derive from the same classified frame; a job that writes
    both should persist it (see ``windowstats.sources.sinks``) so the
    payloads are parsed once.
    """
    reading_cols = reading_columns or PARSED_COLUMNS
    dead_cols = dead_columns or DEAD_LETTER_COLUMNS
    needed = [c for c in reading_cols + dead_cols if c != "element"] + ["payload", "exception_type"]
    classified = classify_payloads(messages, list(dict.fromkeys(needed)), naive_tz=naive_tz)
    return valid_readings(classified, reading_cols), rejected_messages(classified, dead_cols)
