"""Prices and volumes of landed hourly candles: daily bars, and how far trading moves the price.

The warehouse keeps only the close of a candle. The exchange's responses carry
all of it: ``[time, low, high, open, close, volume]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.expressions import computed_once, epoch_seconds_to_timestamp, lenient_double, strict_json

HOURLY = ("3600", "ONE_HOUR")
CANDLE_FIELDS = ["time", "low", "high", "open", "close", "volume"]


def hourly_bars(candle_responses: DataFrame) -> DataFrame:
    """``id, timestamp, open, high, low, close, volume`` of every landed hourly candle, one per pair and hour.

    An element of a response that isn't six finite numbers, or text of numbers,
    is left out without its neighbours. Of several fetches of an hour the latest
    counts, then the greatest close, volume, high, low and open.
    """
    rows = candle_responses.filter((F.col("status_code") == 200) & F.col("granularity").isin(*HOURLY))
    candles = F.transform(strict_json("body", "array<variant>"), lambda c: F.try_variant_get(c, "$", "array<string>"))
    numbers = {name: lenient_double(F.get("_candle", F.lit(i))) for i, name in enumerate(CANDLE_FIELDS)}
    found = computed_once(rows.select("id", "fetched_at", F.explode(candles).alias("_candle")), **numbers)
    for name in CANDLE_FIELDS:
        found = found.filter(F.abs(name) < F.lit(float("inf")))
    best = F.max(F.struct("fetched_at", "close", "volume", "high", "low", "open")).alias("_best")
    return (found.withColumn("timestamp", epoch_seconds_to_timestamp(F.col("time").try_cast("bigint")))
            .filter(F.col("timestamp").isNotNull()).groupBy("id", "timestamp").agg(best)
            .select("id", "timestamp", *[f"_best.{name}" for name in ("open", "high", "low", "close", "volume")]))


HOURLY_BARS_SQL = f"""
WITH r AS (SELECT id, fetched_at, json_extract(body, '$[*]') AS candles FROM candle_responses
           WHERE status_code = 200 AND granularity IN {HOURLY} AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
c AS (SELECT id, fetched_at, unnest(candles) AS c FROM r),
n AS (SELECT id, fetched_at, {', '.join(f"TRY_CAST(json_extract_string(c, '$[{i}]') AS DOUBLE) AS {name}" for i, name in enumerate(CANDLE_FIELDS))}
      FROM c WHERE json_type(c) = 'ARRAY')
SELECT id, to_timestamp(trunc(time)) AS timestamp, open, high, low, close, volume FROM n
WHERE {' AND '.join(f'isfinite({name})' for name in CANDLE_FIELDS)}
QUALIFY row_number() OVER (PARTITION BY id, trunc(time)
                           ORDER BY fetched_at DESC, close DESC, volume DESC, high DESC, low DESC, open DESC) = 1
"""


def daily_bars(bars: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and volume-weighted price per pair and UTC day.

    ``vwap`` is null on a day without volume.
    """
    return (bars.groupBy("id", F.to_date("timestamp").alias("day"))
            .agg(F.min_by("open", "timestamp").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "timestamp").alias("close"), F.sum("volume").alias("volume"),
                 F.sum(F.col("close") * F.col("volume")).alias("traded_value"), F.count(F.lit(1)).alias("candles"))
            .select("id", "day", "open", "high", "low", "close", "volume", "traded_value",
                    F.try_divide("traded_value", "volume").alias("vwap"), "candles"))


DAILY_BARS_SQL = f"""
WITH b AS ({HOURLY_BARS_SQL})
SELECT id, CAST(timezone('UTC', timestamp) AS DATE) AS day, arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, timestamp) AS close, sum(volume) AS volume, sum(close * volume) AS traded_value,
       sum(close * volume) / nullif(sum(volume), 0) AS vwap, count(*) AS candles
FROM b GROUP BY 1, 2
"""


def market_liquidity(bars: DataFrame) -> DataFrame:
    """How much a pair's price moves with the money traded, per UTC month.

    ``price_impact`` is the mean relative change of an hour's price per unit of
    quote currency traded in it, ``depth`` the value that moves the price by 1 %
    (null where the price never moved). The steadiest pair of a month ranks first.
    """
    traded = F.col("close") * F.col("volume")
    hours = (bars.filter((F.col("open") > 0) & (F.col("close") > 0) & (F.col("volume") > 0))
             .select("id", F.trunc("timestamp", "month").alias("month"), traded.alias("_value"),
                     F.try_divide(F.abs(F.try_divide("close", "open") - 1), traded).alias("_impact")))
    # One row per pair and month: the ranking window holds the pairs of a month.
    order = Window.partitionBy("month").orderBy(F.col("price_impact").asc_nulls_last(), "id")
    return (hours.groupBy("id", "month")
            .agg(F.count(F.lit(1)).alias("candles"), F.avg("_value").alias("mean_traded_value"), F.avg("_impact").alias("price_impact"))
            .withColumn("depth", F.try_divide(F.lit(0.01), "price_impact"))
            .withColumn("liquidity_rank", F.row_number().over(order).cast("bigint")))


MARKET_LIQUIDITY_SQL = f"""
WITH b AS ({HOURLY_BARS_SQL}),
m AS (SELECT id, CAST(date_trunc('month', timezone('UTC', timestamp)) AS DATE) AS month, count(*) AS candles,
             avg(close * volume) AS mean_traded_value, avg(abs(close / open - 1) / (close * volume)) AS price_impact
      FROM b WHERE open > 0 AND close > 0 AND volume > 0 GROUP BY 1, 2)
SELECT *, 0.01 / nullif(price_impact, 0) AS depth, row_number() OVER (PARTITION BY month ORDER BY price_impact, id) AS liquidity_rank
FROM m
"""
