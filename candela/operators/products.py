"""History of the exchange's listed products from its daily catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.sources.landed import CATALOG_PRODUCTS_SQL

FIELDS = ["base_currency", "quote_currency", "display_name", "status"]


def product_history(products: DataFrame) -> DataFrame:
    """One row per product and version: a stretch of catalog dates over which its fields stay the same.

    Of repeated entries of a day the first in catalog order counts. Days without
    the product don't end a version; a return to earlier values starts a new one.
    A product has one row per day here, so its whole history is ordered at once.
    """
    daily = (products.filter(F.col("id") != "").groupBy("id", "snapshot_date")
             .agg(F.min_by(F.struct(*FIELDS), "catalog_pos").alias("_now")))
    order = Window.partitionBy("id").orderBy("snapshot_date")
    changed = ~F.col("_now").eqNullSafe(F.lag("_now").over(order))
    versions = (daily.withColumn("_changed", changed).withColumn("version", F.count_if("_changed").over(order))
                .groupBy("id", "version", "_now").agg(F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
                                                      F.count(F.lit(1)).alias("days")))
    latest = F.max("version").over(Window.partitionBy("id"))
    return versions.select("id", "version", *[F.col(f"_now.{f}").alias(f) for f in FIELDS], "first_seen", "last_seen", "days",
                           (F.col("version") == latest).alias("is_current"))


PRODUCT_HISTORY_SQL = f"""
WITH p AS (SELECT * FROM ({CATALOG_PRODUCTS_SQL}) WHERE id <> ''
           QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY catalog_pos) = 1),
f AS (SELECT *, row(base_currency, quote_currency, display_name, status) AS now FROM p),
c AS (SELECT *, row_number() OVER w = 1 OR now IS DISTINCT FROM lag(now) OVER w AS changed
      FROM f WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)),
v AS (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY id ORDER BY snapshot_date) AS version FROM c)
SELECT id, version, any_value(now)[1] AS base_currency, any_value(now)[2] AS quote_currency, any_value(now)[3] AS display_name,
       any_value(now)[4] AS status, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS days,
       version = max(version) OVER (PARTITION BY id) AS is_current
FROM v GROUP BY id, version
"""
