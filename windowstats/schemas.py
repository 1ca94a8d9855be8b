"""Record layouts shared by sources, operators and sinks."""

from __future__ import annotations

from pyspark.sql import types as T

# A broker message as it reaches the subscription.
MESSAGE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("delivery_attempt", T.IntegerType()),
    ]
)

# One line of a landed JSON-lines file.
RAW_LINE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
    ]
)

# A typed, validated reading.
READING = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

# Columns of a valid message after parsing.
PARSED_COLUMNS = ["seq", "message_id", "publish_time", "id", "event_time", "value"]

# Columns of a rejected message.
DEAD_LETTER_COLUMNS = [
    "seq",
    "message_id",
    "publish_time",
    "payload",
    "element",
    "exception_type",
    "exception_message",
]

# Columns of one per-window, per-key summary row.
SUMMARY_COLUMNS = [
    "window_start",
    "window_end",
    "id",
    "first_ts",
    "last_ts",
    "records",
    "mean",
]

# Error classes, in the order the checks run.
ERROR_CLASSES = [
    "UnicodeDecodeError",
    "JSONDecodeError",
    "TypeError",
    "KeyError",
    "ValueError",
    "ValidationError",
]
