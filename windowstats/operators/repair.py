"""Repairs of payloads that known publisher faults broke.

A repaired payload is written as a message of its own and goes through the same
checks as any other, so a repair never lets through what validation would reject.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowstats.functions import payload as json
from windowstats.operators import ingest

#: Seconds since 1970 of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


@dataclass(frozen=True)
class Repairs:
    """``keys``: the key to read where a required one is missing.  ``epoch_seconds``:
    whether an integer timestamp means seconds since 1970-01-01 UTC."""

    keys: Mapping[str, str] = field(default_factory=lambda: {"id": "sensor", "value": "val"})
    epoch_seconds: bool = True


def _text(value: Column) -> Column:
    """A field as JSON text, with bare non-finite numbers as they were written."""
    text = F.to_json(value)
    tokens = {"NaN": "nan", "Infinity": "inf", "-Infinity": "-inf"}
    for stand_in, number in json.SPECIAL_NUMBER_STAND_INS.items():
        token = next(t for t, name in tokens.items() if name == str(number))
        text = F.when(text == stand_in, F.lit(token)).otherwise(text)
    return text


def repaired_payloads(dead: DataFrame, repairs: Repairs = Repairs()) -> DataFrame:
    """Dead letters whose payload is one JSON object, with all repairs that apply made to it."""
    names = ("id", "timestamp", "value")
    kept = dead.columns
    parsed = ingest.classify_payloads(dead.select("payload", F.struct(*kept).alias("letter")), ["letter", "text", "top_kind"])
    rooted = parsed.where("top_kind = 'object'").select("letter", json.document_root(json.wrap_document(F.col("text"))).alias("root"))

    def found(name: str) -> Column:
        own = json.field(F.col("root"), name)
        other = repairs.keys.get(name)
        return (own if other is None else F.coalesce(own, json.field(F.col("root"), other))).alias(name)

    fields = rooted.select("letter", *[found(name) for name in names])
    stamp = F.col("timestamp")
    seconds = F.when(F.schema_of_variant(stamp) == "BIGINT", F.try_variant_get(stamp, "$", "bigint"))
    instant = F.date_format(F.timestamp_seconds(F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    timestamp = F.concat(F.lit('"'), instant, F.lit('"')) if repairs.epoch_seconds else F.lit(None).cast("string")
    texts = {"id": _text(F.col("id")), "timestamp": F.coalesce(timestamp, _text(stamp)), "value": _text(F.col("value"))}
    members = F.concat_ws(", ", *[F.concat(F.lit(f'"{name}": '), text) for name, text in texts.items()])
    return fields.select(*[F.col(f"letter.{c}").alias(c) for c in kept if c != "payload"], F.encode(F.concat(F.lit("{"), members, F.lit("}")), "UTF-8").alias("payload"))


def repair(dead: DataFrame, repairs: Repairs = Repairs()) -> DataFrame:
    """Dead letters that are valid readings once repaired, with their former ``exception_type``."""
    letters = repaired_payloads(dead.select("seq", "message_id", "publish_time", "payload", F.col("exception_type").alias("fault")), repairs)
    columns = ["seq", "message_id", "publish_time", "id", "event_time", "value"]
    return ingest.parse_messages(letters, [*columns, "fault"]).withColumnRenamed("fault", "exception_type")
