"""Session settings and shared working folders.

Every job runs in UTC with ANSI mode left on, so divisions that the market
formulas leave undefined are written with ``try_divide`` instead of relying on
lenient arithmetic. Adaptive query execution stays on: it coalesces small
shuffle partitions, splits skewed join partitions and turns a join into a
broadcast only when the measured size of one side is below the threshold.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "candela",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; jobs write their
    intermediate tables, stream checkpoints and outputs under it. Only a local
    session without the setting gets a private temporary folder, so that tests
    and single-machine runs work unchanged.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="candela-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def arrow_batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Hand rows to Python in batches of about ``size`` bytes in the jobs started here.

    Spark otherwise counts 10,000 rows, which are tens of megabytes of text, held both by the executor and by Python.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame, label: str, sort_by: tuple[str, ...] = (), **options: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage like a checkpoint, in a single pass and in a
    columnar form that later scans can prune, and the copy lives in the shared
    folder, so a lost executor never forces the upstream work to be redone.
    ``sort_by`` orders rows within each file, so row-group statistics let
    filters on those columns skip data. ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    (df.sortWithinPartitions(*sort_by) if sort_by else df).write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
