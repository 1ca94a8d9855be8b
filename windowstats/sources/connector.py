"""Landing the records of a broker connector as a message table.

Connectors differ in their columns.  A mapping says which column, or expression,
of a record feeds which column of a message; message columns that it leaves out
are null.  ``KAFKA`` fits Spark's Kafka source.

A subscription can often be read only once.  ``start_landing`` writes what it
delivers to a message table, which any number of jobs can then read and replay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowstats.schemas import MESSAGE


def headers_map(headers: Column | str, name: str = "key", value: str = "value") -> Column:
    """Record headers (a list of names and UTF-8 bytes) as a map of texts.

    Of repeated names the last counts.  No headers give null, an empty list an
    empty map, and a header without a value a null value.
    """
    entries = F.col(headers) if isinstance(headers, str) else headers
    names = F.array_distinct(F.transform(entries, lambda h: h[name]))

    def last(wanted: Column) -> Column:
        return F.element_at(F.filter(entries, lambda h: h[name] == wanted), -1)[value].cast("string")

    return F.map_from_arrays(names, F.transform(names, last))


#: Spark's Kafka source, read with ``includeHeaders``; offsets are unique within one partition of a topic.
KAFKA: dict[str, str | Column] = {
    "seq": "offset", "publish_time": "timestamp", "payload": "value", "ordering_key": "key",
}


def as_messages(records: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Records of any source in the columns of a message table."""
    unknown = set(mapping) - set(MESSAGE.fieldNames())
    if unknown:
        raise ValueError(f"not columns of a message: {', '.join(sorted(unknown))}")

    def column(name: str) -> Column:
        source = mapping.get(name, F.lit(None))
        return F.col(source) if isinstance(source, str) else source

    return records.select(*[column(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE.fields])


def start_landing(
    records: DataFrame, mapping: Mapping[str, str | Column], path: str, checkpoint: str
) -> StreamingQuery:
    """Append a stream of records to the message table at ``path``.

    Spark's file sink records the files of each batch in the table's log, so a
    batch that is written again after a restart counts once.  No record is too old.
    """
    return (
        as_messages(records, mapping)
        .writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        .outputMode("append").start()
    )
