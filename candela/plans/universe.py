"""Ranking, publishing and backfill jobs over landed exchange responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import bars as BR
from candela.operators import universe as U
from candela.operators.history import dedupe_history
from candela.operators.products import product_history
from candela.operators.reconcile import reconcile_candles
from candela.session import materialize, run_folder
from candela.sinks.tables import write_messages, write_rows
from candela.sources import landed as L
from candela.sources.tables import (CANDLE_HISTORY, CANDLE_RESPONSES, CATALOG_RESPONSES, LOOKUP_RESPONSES,
                                    read_table)


def catalog_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.catalog_products(read_table(spark, data_dir, CATALOG_RESPONSES))


def parse_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_stats(read_table(spark, data_dir, LOOKUP_RESPONSES))


def parse_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_ticker(read_table(spark, data_dir, LOOKUP_RESPONSES))


def ranked_entries(spark: SparkSession, data_dir: str, limit: int = 20, quote: str | None = "USD",
                   multiplier: int | None = 10) -> DataFrame:
    """Ranked universe per snapshot date, keeping each entry's JSON text."""
    lookups = read_table(spark, data_dir, LOOKUP_RESPONSES)
    entries = L.catalog_entries(read_table(spark, data_dir, CATALOG_RESPONSES))
    return U.rank_universe(entries, L.parse_stats(lookups), L.parse_ticker(lookups), limit, quote, multiplier)


def rank_universe_job(spark: SparkSession, data_dir: str, limit: int = 20, quote: str | None = "USD",
                      multiplier: int | None = 10) -> DataFrame:
    return ranked_entries(spark, data_dir, limit, quote, multiplier).select(*U.RANK_COLUMNS)


RANK_UNIVERSE_SQL = U.rank_universe_sql(L.CATALOG_PRODUCTS_SQL, L.PARSE_STATS_SQL, L.PARSE_TICKER_SQL)

BACKFILL_PLAN_SQL = f"""
WITH a AS (SELECT max(fetched_at) AS as_of FROM catalog_responses WHERE status_code = 200),
u AS ({RANK_UNIVERSE_SQL}),
t AS (SELECT u.rank, u.id, timezone('UTC', a.as_of) AS as_of FROM u, a
      WHERE u.snapshot_date = CAST(timezone('UTC', a.as_of) AS DATE)),
n AS (SELECT t.*, unnest(range(0, 53)) AS range_no FROM t)
SELECT rank, id, range_no,
       timezone('UTC', as_of - INTERVAL 365 DAY + range_no * INTERVAL 7 DAY) AS range_start,
       timezone('UTC', least(as_of - INTERVAL 365 DAY + (range_no + 1) * INTERVAL 7 DAY, as_of)) AS range_end
FROM n
"""


def _latest_catalog_fetch(spark: SparkSession, data_dir: str) -> Column:
    cat = read_table(spark, data_dir, CATALOG_RESPONSES).filter(F.col("status_code") == 200)
    return cat.agg(F.max("fetched_at")).scalar()


def publish_snapshots(spark: SparkSession, data_dir: str, out_path: str, as_of: Column | None = None,
                      limit: int = 20, quote: str | None = "USD", kafka_servers: str | None = None
                      ) -> tuple[DataFrame, int, int]:
    """Build and publish the snapshot messages of every ranked day.

    The messages are materialized first, so the published rows and the
    returned rows are the same. Returns the messages, how many were sent and
    how many were built.
    """
    as_of = _latest_catalog_fetch(spark, data_dir) if as_of is None else as_of
    msgs = materialize(U.snapshot_messages(ranked_entries(spark, data_dir, limit, quote), as_of), "snapshot-messages")
    built = msgs.count()
    sent = write_messages(msgs, out_path, U.MARKET_TOPIC, kafka_servers)
    return msgs, sent, built


def publish_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to a fresh message folder and return the published messages."""
    msgs, sent, built = publish_snapshots(spark, data_dir, run_folder(spark, "market-data"))
    if sent != built:
        raise RuntimeError(f"published {sent} of {built} snapshot messages")
    return msgs


def product_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_history(L.catalog_products(read_table(spark, data_dir, CATALOG_RESPONSES)))


def backfill_plan_job(spark: SparkSession, data_dir: str, as_of: Column | None = None, days: int = 365,
                      limit: int = 20, quote: str | None = "USD") -> DataFrame:
    """Seven-day request ranges for the pairs ranked on the day of ``as_of``
    (by default the newest successful catalog fetch)."""
    as_of = _latest_catalog_fetch(spark, data_dir) if as_of is None else as_of
    return U.backfill_plan(ranked_entries(spark, data_dir, limit, quote), as_of, days)


def _latest_candle_fetch(spark: SparkSession, data_dir: str) -> Column:
    return read_table(spark, data_dir, CANDLE_RESPONSES).agg(F.max("fetched_at")).scalar()


def backfill_candles(spark: SparkSession, data_dir: str, out_path: str, as_of: Column | None = None,
                     kafka_servers: str | None = None, plan: DataFrame | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Publish the candles of landed backfill responses as keyed messages.

    With ``plan`` only responses to its requests are published. Returns the
    messages, candle counts per pair and range, and the total sent; the counts
    are also written beside the messages, to ``<out_path>_counts``.
    """
    as_of = _latest_candle_fetch(spark, data_dir) if as_of is None else as_of
    responses = read_table(spark, data_dir, CANDLE_RESPONSES)
    if plan is not None:
        responses = U.planned_responses(responses, plan)
    return publish_candles(responses, out_path, as_of, kafka_servers)


def publish_candles(responses: DataFrame, out_path: str, as_of: Column, kafka_servers: str | None = None,
                    keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, int]:
    """Publish the candles of ``responses``; returns the messages, the counts per pair and range, and the total sent."""
    msgs = materialize(U.candle_messages(L.candle_payloads(responses), as_of, keep), "candle-messages")
    sent = write_messages(msgs, out_path, U.HISTORY_TOPIC, kafka_servers)
    write_rows(L.backfill_counts(responses), f"{out_path}_counts", mode="append")
    return msgs, responses.sparkSession.read.parquet(f"{out_path}_counts"), sent


def backfill_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs, _, _ = backfill_candles(spark, data_dir, run_folder(spark, "market-data-historical"))
    return msgs


def backfill_ranked_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle messages of the ranked pairs alone.

    The plan is that of the newest landed range: the pairs ranked on the day it
    ends, in whole weeks back from there. Responses to other requests stay out.
    """
    newest = read_table(spark, data_dir, CANDLE_RESPONSES).agg(F.max("range_end")).scalar()
    msgs, _, _ = backfill_candles(spark, data_dir, run_folder(spark, "ranked-historical"),
                                  plan=backfill_plan_job(spark, data_dir, as_of=newest, days=364))
    return msgs


def backfill_universe(spark: SparkSession, data_dir: str, out_path: str, as_of: Column | None = None, limit: int = 20,
                      quote: str | None = "USD", kafka_servers: str | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Publish the candles of every backfill run, each for the pairs ranked on the day it fetched them.

    Returns the same as :func:`backfill_candles`; ranges that failed are counted in
    the second table. A day without a ranking publishes nothing.
    """
    as_of = _latest_candle_fetch(spark, data_dir) if as_of is None else as_of
    ranked = materialize(ranked_entries(spark, data_dir, limit, quote).select("snapshot_date", "id"), "ranked-pairs")
    responses = U.ranked_responses(read_table(spark, data_dir, CANDLE_RESPONSES), ranked)
    msgs, counts, sent = publish_candles(responses, out_path, as_of, kafka_servers, keep=("run_date", "range_start"))
    return msgs.select("run_date", "key", "range_start", "candle_time", "value"), counts, sent


def backfill_universe_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Messages of the ranked pairs' backfills, published to ``target``, by default a fresh folder."""
    return backfill_universe(spark, data_dir, target or run_folder(spark, "universe-historical"))[0]


def daily_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.daily_bars(BR.hourly_bars(read_table(spark, data_dir, CANDLE_RESPONSES)))


def market_liquidity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.market_liquidity(BR.hourly_bars(read_table(spark, data_dir, CANDLE_RESPONSES)))


def candle_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.candle_rows(read_table(spark, data_dir, CANDLE_RESPONSES))


def backfill_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.backfill_counts(read_table(spark, data_dir, CANDLE_RESPONSES))


def reconcile_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed candles that the history lacks or holds with another close; only landed hours are deduplicated."""
    landed = materialize(L.candle_rows(read_table(spark, data_dir, CANDLE_RESPONSES)), "landed-candles")
    history = read_table(spark, data_dir, CANDLE_HISTORY).join(landed, ["id", "timestamp"], "left_semi")
    return reconcile_candles(landed, dedupe_history(history))
