"""Normalising topic messages into typed table rows.

The same functions serve batch reads of a topic dump and Structured Streaming
reads of the live topic: they are row-wise column expressions, so a streaming
query stays stateless. Each record gets a ``reason``: null when it loads,
otherwise the first rule it breaks. Accepted rows go to the table and rejected
records, with their payload, to a rejects table, so nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candela.functions.expressions import (computed_once, epoch_seconds_to_timestamp, iso_text_to_timestamp, json_field,
                                           lenient_double, split_pair, strict_json, truncated_epoch_seconds, whole_number,
                                           zoneless_text_to_timestamp)
from candela.operators.universe import HISTORY_TOPIC, MARKET_TOPIC

CANDLE_TABLE_COLUMNS = ["id", "timestamp", "close", "ingestion_timestamp", "partition_date"]
SNAPSHOT_TABLE_COLUMNS = ["id", "base_currency", "quote_currency", "display_name", "status", "volume_30d", "price",
                          "rank", "ingestion_timestamp", "partition_date"]
REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "payload", "reason"]

NOT_OBJECT = "not a JSON object"
MISSING_ID = "missing id"
MISSING_TIMESTAMP = "missing timestamp"
BAD_TIMESTAMP = "bad timestamp"


def _parsed(records: DataFrame, names: list[str], **more: Column) -> DataFrame:
    """Records with their ``payload`` text and, read from it once, ``more`` columns and ``_fields``.

    ``_fields`` holds the text of the named fields, and is null if the payload is no JSON object.
    """
    parsed = computed_once(records.withColumn("payload", F.col("value").cast("string")),
                           _m=strict_json("payload", "map<string,string>"), **more)
    fields = F.struct(F.map_keys("_m").alias("_keys"), *[json_field(F.col("_m"), name).alias(name) for name in names])
    return computed_once(parsed, _fields=F.when(F.col("_m").isNotNull(), fields)).drop("_m")


def normalize_candles(records: DataFrame, as_of: Column) -> DataFrame:
    """Candle messages as ``historical_data`` rows plus a ``reason`` column.

    The candle time is epoch seconds from a number or numeric text (fraction
    dropped) or ISO text read as UTC. The partition date is the candle's date
    when the time was sent as a non-zero number or as digits only, else
    ``as_of``.
    """
    ts_text, number_token, secs = F.col("_fields.timestamp"), F.col("_number"), F.col("_seconds")
    ts = F.when(secs.isNotNull(), epoch_seconds_to_timestamp(secs)).otherwise(iso_text_to_timestamp(ts_text))
    df = _parsed(records, CANDLE_TABLE_COLUMNS[:4], _number=F.from_json("payload", "struct<timestamp:double>").getField("timestamp"))
    df = computed_once(computed_once(df, _seconds=truncated_epoch_seconds(ts_text)), _ts=ts)
    ident = F.col("_fields.id")
    reason = (F.when(F.col("_fields").isNull(), F.lit(NOT_OBJECT))
              .when(ident.isNull() | (ident == ""), F.lit(MISSING_ID))
              .when(ts_text.isNull() | (ts_text == ""), F.lit(MISSING_TIMESTAMP))
              .when(F.col("_ts").isNull(), F.lit(BAD_TIMESTAMP)))
    sent_as_epoch = ((number_token.isNotNull() & (number_token != 0)) |
                     (number_token.isNull() & F.regexp_like(ts_text, F.lit("^[0-9]+$"))))
    return (df.withColumn("reason", reason)
            .withColumn("id", ident)
            .withColumn("timestamp", F.col("_ts"))
            .withColumn("close", lenient_double(F.col("_fields.close")))
            .withColumn("ingestion_timestamp", zoneless_text_to_timestamp(F.col("_fields.ingestion_timestamp")))
            .withColumn("partition_date", F.when(sent_as_epoch, F.to_date(F.col("_ts"))).otherwise(as_of.cast("date")))
            .drop("_fields", "_ts", "_number", "_seconds"))


def normalize_snapshots(records: DataFrame, as_of: Column) -> DataFrame:
    """Snapshot messages as ``market_data`` rows plus a ``reason`` column.

    Prices and volumes are coerced to double, the rank to a whole number.
    When the message has no ``base_currency`` key and its id holds a ``-``,
    both currencies come from splitting the id at the first ``-``.
    """
    df = _parsed(records, SNAPSHOT_TABLE_COLUMNS[:9])
    ident = F.col("_fields.id")
    keys = F.col("_fields._keys")
    derive = ~F.array_contains(keys, "base_currency") & ident.contains("-")
    base, quote = split_pair(ident)
    reason = (F.when(F.col("_fields").isNull(), F.lit(NOT_OBJECT))
              .when(ident.isNull() | (ident == ""), F.lit(MISSING_ID)))
    return (df.withColumn("reason", reason)
            .withColumn("id", ident)
            .withColumn("base_currency", F.when(derive, base).otherwise(F.col("_fields.base_currency")))
            .withColumn("quote_currency", F.when(derive, quote).otherwise(F.col("_fields.quote_currency")))
            .withColumn("display_name", F.col("_fields.display_name"))
            .withColumn("status", F.col("_fields.status"))
            .withColumn("volume_30d", lenient_double(F.col("_fields.volume_30d")))
            .withColumn("price", lenient_double(F.col("_fields.price")))
            .withColumn("rank", whole_number(F.col("_fields.rank")))
            .withColumn("ingestion_timestamp", zoneless_text_to_timestamp(F.col("_fields.ingestion_timestamp")))
            .withColumn("partition_date", as_of.cast("date"))
            .drop("_fields"))


def accepted(normalized: DataFrame, columns: list[str]) -> DataFrame:
    return normalized.filter(F.col("reason").isNull()).select(*columns)


def rejected(normalized: DataFrame) -> DataFrame:
    return normalized.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def normalize_topic_records(records: DataFrame, as_of: Column) -> DataFrame:
    """Both topics at once: ``topic``, ``reason`` and the topic coordinates.

    Records of other topics are left out.
    """
    candles = normalize_candles(records.filter(F.col("topic") == HISTORY_TOPIC), as_of)
    snaps = normalize_snapshots(records.filter(F.col("topic") == MARKET_TOPIC), as_of)
    cols = ["topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "key", "payload", "reason"]
    return candles.select(*cols).unionByName(snaps.select(*cols))


def quarantine_rejects(records: DataFrame, as_of: Column) -> DataFrame:
    """Every record of the two topics that cannot be loaded, with its reason."""
    return normalize_topic_records(records, as_of).filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def ingestion_counts(records: DataFrame, as_of: Column) -> DataFrame:
    """Per topic and UTC day: records, accepted, rejected and distinct keys."""
    n = normalize_topic_records(records, as_of)
    return (n.withColumn("day", F.to_date("kafka_timestamp"))
            .groupBy("topic", "day")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("reason").isNull()).alias("accepted"),
                 F.count_if(F.col("reason").isNotNull()).alias("rejected"),
                 F.count_distinct("key").alias("keys")))


def approx_distinct_keys(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of both topics: exact record count and approximate distinct keys.

    HyperLogLog++ sketches merge across partitions, so the estimate needs no
    shuffle of the keys themselves.
    """
    return (records.filter(F.col("topic").isin(MARKET_TOPIC, HISTORY_TOPIC))
            .withColumn("day", F.to_date("kafka_timestamp"))
            .groupBy("topic", "day")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("key", rsd).alias("keys_approx")))


def conform_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Rows in the layout of a target schema.

    Unknown columns are dropped, missing ones are null, and each column is
    cast leniently (``try_cast``) to its declared type. Adding a column to the
    table means widening ``ddl``.
    """
    schema = StructType.fromDDL(ddl)
    present = set(df.columns)
    cols = [(F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields]
    return df.select(*cols)
