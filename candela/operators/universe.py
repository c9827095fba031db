"""Ranking the traded universe and planning backfills.

Each day the producer ranks the exchange's pairs by traded value
(30-day volume times price) and publishes the top ones. Only the first
``multiplier * limit`` catalog entries with the chosen quote currency are
candidates, in catalog order; entries without an id still use a slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.expressions import iso_timestamp_text, notional, truncated_epoch_seconds

MARKET_TOPIC = "market-data"
HISTORY_TOPIC = "market-data-historical"


def rank_universe(products: DataFrame, stats: DataFrame, tickers: DataFrame, limit: int = 20,
                  quote: str | None = "USD", multiplier: int | None = 10) -> DataFrame:
    """Top ``limit`` pairs per snapshot date by notional, ranked 1, 2, 3 without ties.

    Both the candidate cap and the final top-``limit`` window are evaluated as
    group limits: each task keeps at most that many rows per date before the
    shuffle.
    """
    cands = products
    if quote:
        cands = cands.filter(F.col("quote_currency") == F.lit(quote))
    if multiplier:
        slot = F.row_number().over(Window.partitionBy("snapshot_date").orderBy("catalog_pos"))
        cands = cands.withColumn("_slot", slot).filter(F.col("_slot") <= multiplier * limit).drop("_slot")
    cands = cands.filter(F.col("id").isNotNull() & (F.col("id") != ""))
    enriched = (cands.join(stats, ["snapshot_date", "id"], "inner")
                .join(tickers, ["snapshot_date", "id"], "left")
                .withColumn("_notional", notional("volume_30d", "price")))
    order = Window.partitionBy("snapshot_date").orderBy(F.col("_notional").desc(), F.col("catalog_pos").asc())
    ranked = enriched.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= limit)
    keep = [c for c in ranked.columns if c not in ("_notional",)]
    return ranked.select(*keep)


RANK_COLUMNS = ["snapshot_date", "rank", "catalog_pos", "id", "base_currency", "quote_currency", "display_name",
                "status", "volume_30d", "price"]


def rank_universe_sql(products_sql: str, stats_sql: str, ticker_sql: str, limit: int = 20,
                      quote: str = "USD", multiplier: int = 10) -> str:
    return f"""
WITH p AS ({products_sql}), st AS ({stats_sql}), tk AS ({ticker_sql}),
q AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY catalog_pos) AS slot
      FROM p WHERE quote_currency = '{quote}'),
c AS (SELECT * FROM q WHERE slot <= {multiplier * limit} AND id IS NOT NULL AND id <> ''),
e AS (SELECT c.*, st.volume_30d, tk.price,
             coalesce(st.volume_30d, 0) * coalesce(tk.price, 0) AS notional
      FROM c JOIN st USING (snapshot_date, id) LEFT JOIN tk USING (snapshot_date, id)),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY notional DESC, catalog_pos) AS rank FROM e)
SELECT snapshot_date, rank, catalog_pos, id, base_currency, quote_currency, display_name, status, volume_30d, price
FROM r WHERE rank <= {limit}
"""


def snapshot_messages(ranked: DataFrame, as_of: Column) -> DataFrame:
    """Keyed JSON messages for the ranked universe.

    The value is the catalog entry exactly as landed, plus ``volume_30d``,
    ``rank``, ``price`` (only when known) and ``ingestion_timestamp``. These
    replace fields of the same name; the entry's other fields keep their JSON
    types. Of a field that the entry repeats, the last value counts.
    """
    added = ["volume_30d", "rank", "price", "ingestion_timestamp"]
    stamp = F.create_map(F.lit("volume_30d"), F.col("volume_30d").cast("variant"), F.lit("rank"), F.col("rank").cast("variant"),
                         F.lit("ingestion_timestamp"), iso_timestamp_text(as_of).cast("variant"))
    priced = F.map_concat(stamp, F.create_map(F.lit("price"), F.col("price").cast("variant")))
    fields = F.map_entries(F.from_json("element", "map<string,variant>"))
    names = F.transform(fields, lambda f: f["key"])
    own = F.map_from_entries(F.filter(fields, lambda f, i: ~f["key"].isin(added) & ~F.array_contains(
        F.slice(names, i + 2, F.size(names)), f["key"])))
    value = F.to_json(F.map_concat(own, F.when(F.col("price").isNull(), stamp).otherwise(priced)))
    return (ranked
            .select("snapshot_date", "rank", F.lit(MARKET_TOPIC).alias("topic"),
                    F.col("id").alias("key"), value.alias("value")))


def backfill_ranges(rows: DataFrame, as_of: Column, days: int) -> DataFrame:
    """Each row repeated for the seven-day request ranges covering
    ``[as_of - days, as_of)``, the last one clipped at ``as_of``.

    Adds ``range_no`` (from 0), ``range_start`` and ``range_end``.
    """
    count = -(-days // 7)
    if count <= 0:
        return (rows.limit(0).withColumn("range_no", F.lit(None).cast("bigint"))
                .withColumn("range_start", F.lit(None).cast("timestamp"))
                .withColumn("range_end", F.lit(None).cast("timestamp")))
    start = as_of - F.make_interval(days=F.lit(days))
    n = F.col("range_no")
    return (rows.withColumn("range_no", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))))
            .withColumn("range_start", start + F.make_interval(days=(n * 7).cast("int")))
            .withColumn("range_end", F.least(start + F.make_interval(days=((n + 1) * 7).cast("int")), as_of)))


def backfill_plan(ranked: DataFrame, as_of: Column, days: int = 365) -> DataFrame:
    """Request ranges for each pair ranked on the UTC date of ``as_of``."""
    today = ranked.filter(F.col("snapshot_date") == F.to_date(as_of)).select("rank", "id")
    return backfill_ranges(today, as_of, days).select("rank", "id", "range_no", "range_start", "range_end")


def candle_messages(payloads: DataFrame, as_of: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """One keyed message per candle of every usable, complete candle response.

    Only time and close survive. Both keep the JSON form they arrived in
    (number, text or null). ``keep`` names columns of the response to add.
    """
    good = payloads.filter(F.col("usable") & ~F.col("short"))
    c = good.select("id", *keep, F.explode(F.arrays_zip("_candles", "_raw")).alias("_c"))
    raw = F.col("_c._raw")
    value = F.to_json(F.struct(F.get(raw, F.lit(0)).alias("timestamp"), F.get(raw, F.lit(4)).alias("close"), F.col("id"),
                               iso_timestamp_text(as_of).alias("ingestion_timestamp")))
    return c.select(F.col("id").alias("key"), truncated_epoch_seconds(F.get(F.col("_c._candles"), F.lit(0))).alias("candle_time"),
                    value.alias("value"), *keep)


def ranked_responses(responses: DataFrame, ranked: DataFrame) -> DataFrame:
    """Candle responses fetched on a day whose ranking holds their pair, with that day as ``run_date``."""
    days = ranked.select(F.col("snapshot_date").alias("run_date"), "id").distinct()
    return responses.withColumn("run_date", F.to_date("fetched_at")).join(days, ["run_date", "id"], "left_semi")


def planned_responses(responses: DataFrame, plan: DataFrame) -> DataFrame:
    """Landed candle responses that answer a request of the backfill plan.

    A semi-join on pair and range: history is restricted to the ranked pairs
    of the plan, for every one of their ranges.
    """
    return responses.join(plan.select("id", "range_start", "range_end").distinct(),
                          ["id", "range_start", "range_end"], "left_semi")
