"""Writers for the warehouse tables, rejects and message folders.

Tables are Parquet folders partitioned by ``partition_date``. Rows are
rebalanced by day before writing: adaptive execution gives each day its own
partition, splits a very busy day over several tasks and merges small ones, so
a day lands in few files without a sampling pass over the input. Each file is
sorted by pair and hour, so date and id filters skip by row-group statistics.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CLUSTER_CANDIDATES = ("base_currency", "quote_currency", "id", "timestamp")


def cluster_columns(columns: list[str]) -> list[str]:
    """Columns to cluster rows by within a day: whichever of the currency
    columns, the pair id and the candle time the table has."""
    return [c for c in CLUSTER_CANDIDATES if c in columns]


def write_partitioned(df: DataFrame, path: str, mode: str = "append",
                      cluster_by: tuple[str, ...] | None = None,
                      partition_by: str = "partition_date") -> int:
    """Write ``df`` partitioned by day and clustered within each day.

    Returns the number of rows written, counted while writing. An empty input
    in append mode writes nothing.
    """
    cluster = cluster_columns(df.columns) if cluster_by is None else [c for c in cluster_by if c in df.columns]
    keys = [partition_by, *cluster]
    obs = Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    laid_out = counted.hint("rebalance", partition_by).sortWithinPartitions(*keys)
    laid_out.write.mode(mode).partitionBy(partition_by).parquet(path)
    return int(obs.get["rows"])


def read_partitioned(spark: SparkSession, path: str, schema: str, columns: list[str]) -> DataFrame:
    """Read a day-partitioned table back with its declared column order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def write_rows(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> int:
    """Write ``df`` as-is and return the number of rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(fmt).save(path)
    return int(obs.get["rows"])


def write_messages(messages: DataFrame, path: str, topic: str | None = None,
                   kafka_servers: str | None = None) -> int:
    """Publish keyed JSON messages and return how many were sent.

    With ``kafka_servers`` the rows go to the Kafka topic (``key`` and
    ``value`` as UTF-8, acknowledged by all replicas, gzip-compressed);
    otherwise to a Parquet folder with the same ``topic, key, value`` columns.
    An empty key is sent as no key, so the broker spreads such messages.
    """
    cols = messages.select(
        (F.lit(topic) if topic else F.col("topic")).alias("topic"),
        F.when(F.length("key") > 0, F.col("key").cast("binary")).alias("key"),
        F.col("value").cast("binary").alias("value"))
    obs = Observation()
    counted = cols.observe(obs, F.count(F.lit(1)).alias("rows"))
    if kafka_servers:
        (counted.write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers)
         .option("kafka.acks", "all")
         .option("kafka.compression.type", "gzip")
         .save())
    else:
        counted.write.mode("append").parquet(path)
    return int(obs.get["rows"])


def ensure_tables(spark: SparkSession, database: str, tables: dict[str, tuple[str, str]],
                  partition_by: str = "partition_date") -> list[str]:
    """Create the database and each ``name -> (schema DDL, location)`` table if absent.

    Tables are Parquet, partitioned by day; if the catalog refuses the layout,
    the table is created without it. Existing tables are left as they are, but
    one that keeps its rows elsewhere raises an error: loads would write to a
    folder that the table doesn't show. Returns the qualified names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, (ddl, location) in tables.items():
        qualified = f"`{database}`.`{name}`"
        base = f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl}) USING parquet"
        try:
            spark.sql(f"{base} PARTITIONED BY ({partition_by}) LOCATION '{location}'")
        except AnalysisException:
            spark.sql(f"{base} LOCATION '{location}'")
        found = (spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}")
                 .filter("col_name = 'Location'").select("data_type").first()[0])
        if _folder(found) != _folder(location):
            raise ValueError(f"{database}.{name} is kept in {found}, not in {location}")
        names.append(f"{database}.{name}")
    return names


def _folder(location: str) -> str:
    """A location without the parts in which a catalog's spelling of it may differ."""
    return re.sub("^file:/*", "/", location).rstrip("/")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def replace_table(df: DataFrame, root: str, version: int) -> DataFrame:
    """Replace a day-partitioned table as one commit.

    The new contents go to their own version folder; only after that write has
    succeeded is a commit record for the version added under ``_commits``.
    Readers use the newest committed version (:func:`read_committed`), so they
    see either the old table or the new one, never a mix, and a failed write
    leaves the current table untouched. Nothing is deleted.
    """
    spark = df.sparkSession
    # A folder of its own for every attempt: one that broke off doesn't stand in the way of the next.
    data = f"{root}/data/v={version}-{uuid.uuid4().hex[:8]}"
    write_partitioned(df, data, mode="errorifexists")
    (spark.createDataFrame([(version, data)], "version bigint, path string")
     .write.mode("append").parquet(f"{root}/_commits/version={version}"))
    return df


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, version: int) -> None:
    """Replace several tables as one commit, so that readers never see one of them without the others.

    A table with a ``partition_date`` named ``historical_data`` is partitioned
    by it, the others are written as they are. A run that breaks off leaves the
    current tables untouched.
    """
    data = f"{root}/data/v={version}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        if name == "historical_data":
            write_partitioned(df, f"{data}/{name}", mode="errorifexists")
        else:
            df.write.parquet(f"{data}/{name}")
    (spark.createDataFrame([(version, data)], "version bigint, path string")
     .write.mode("append").parquet(f"{root}/_commits/version={version}"))


def committed_path(spark: SparkSession, root: str) -> str:
    """Folder of the newest committed version of a table, or of several replaced together."""
    return spark.read.parquet(f"{root}/_commits").orderBy(F.desc("version"), F.desc("path")).select("path").first()[0]


def read_committed(spark: SparkSession, root: str, schema: str, columns: list[str]) -> DataFrame:
    """The newest committed version of a table written by :func:`replace_table`."""
    return read_partitioned(spark, committed_path(spark, root), schema, columns)


def next_version(spark: SparkSession, root: str) -> int:
    """One more than the newest committed version, or 1 for a new table."""
    commits = read_if_written(spark, f"{root}/_commits")
    return 1 if commits is None else commits.agg(F.max("version")).first()[0] + 1
