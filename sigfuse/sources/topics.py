"""Broker records: landing, de-duplication and decoding into the signal log.

A recorded topic export has the broker record schema (key and value as bytes,
topic, partition, offset, producer timestamp). Overlapping exports leave
identical copies of a record; a record is identified by its position
``(topic, partition, offset)``.

The *signal log* is the decoded form every fusion job reads: one row per
distinct record with a non-null value, key and payload as text. Its record
order ``(ts, topic, partition, offset)`` is total and is the order in which
the pairing and gating rules are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Topic names: two status signals, two value signals and
# the control topic that also receives the published results.
STATUS_A = "statusA"
STATUS_B = "statusB"
VALUE_C = "valueC"
VALUE_D = "valueD"
CONTROL = "eventE"
SIGNAL_TOPICS = (STATUS_A, STATUS_B, VALUE_C, VALUE_D)
ALL_TOPICS = (STATUS_A, STATUS_B, VALUE_C, VALUE_D, CONTROL)

# Total record order used by every rule: producer time, then position.
ORDER = ("ts", "topic", "partition", "offset")
POSITION = ("topic", "partition", "offset")

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])



def check_record_schema(records: DataFrame) -> DataFrame:
    """Fail fast unless ``records`` carries the broker record columns and types."""
    have = {f.name: f.dataType for f in records.schema.fields}
    missing = [f.name for f in RECORD_SCHEMA.fields if f.name not in have]
    wrong = [f"{f.name}: {have[f.name].simpleString()} (want {f.dataType.simpleString()})"
             for f in RECORD_SCHEMA.fields
             if f.name in have and have[f.name] != f.dataType]
    if missing or wrong:
        raise ValueError(f"not a broker record table; missing={missing} wrong={wrong}")
    return records.select(*[f.name for f in RECORD_SCHEMA.fields])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a recorded topic export (parquet) with the broker record schema."""
    return check_record_schema(spark.read.parquet(path))


def utf8_text(col: Column | str) -> Column:
    """Bytes read as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def land_topic_records(records: DataFrame, topics=ALL_TOPICS) -> DataFrame:
    """Raw records of the given topics, one row per position, nothing decoded."""
    return (check_record_schema(records)
            .where(F.col("topic").isin(*topics))
            .dropDuplicates(list(POSITION)))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per position with all stored columns and the number of copies.

    Copies of a position are identical in every column, so any one serves.
    """
    cols = [f.name for f in RECORD_SCHEMA.fields if f.name not in POSITION]
    return (check_record_schema(records)
            .groupBy(*POSITION)
            .agg(*[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies"))
            .select(*[f.name for f in RECORD_SCHEMA.fields], "copies"))


def decode_records(records: DataFrame) -> DataFrame:
    """Decode every record with a non-null value, keeping repeated copies.

    This is the narrow step (no shuffle); jobs that partition by key anyway
    drop the copies inside their own partitions instead of shuffling for it.
    """
    return (records
            .where(F.col("value").isNotNull())
            .select(utf8_text("key").alias("key"),
                    F.col("timestamp").alias("ts"),
                    "topic", "partition", "offset",
                    utf8_text("value").alias("payload")))


def decode_signal_log(records: DataFrame) -> DataFrame:
    """The signal log: one decoded row per distinct record with a non-null value."""
    return decode_records(check_record_schema(records)).dropDuplicates(list(POSITION))


def distinct_records(records: DataFrame) -> DataFrame:
    """One raw row per position (copies removed)."""
    return check_record_schema(records).dropDuplicates(list(POSITION))
