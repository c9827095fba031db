"""Each query against a DuckDB statement of the same result, on two data folders."""

import pytest

from candela.operators import bars as BR
from candela.operators import calendar as CAL
from candela.operators import correlations as C
from candela.operators import history as H
from candela.operators import metrics as M
from candela.operators import portfolio as PF
from candela.operators import products as PD
from candela.operators import quality as Q
from candela.operators import reconcile as R
from candela.operators import reports as RP
from candela.operators import restore as RS
from candela.operators import snapshots as SN
from candela.plans import analytics as A
from candela.plans import maintenance as MT
from candela.plans import restore as PRS
from candela.plans import snapshots as PS
from candela.plans import universe as PU
from candela.sources import landed as L
from tests.oracle import compare, duck

CASES = [
    ("dedupe_history", A.dedupe_history_job, H.DEDUPE_HISTORY_SQL, 2),
    ("history_profile", A.history_profile_job, H.HISTORY_PROFILE_SQL, 1),
    ("candle_gaps", A.candle_gaps_job, H.CANDLE_GAPS_SQL, 2),
    ("late_arrivals", A.late_arrivals_job, H.LATE_ARRIVALS_SQL, 1),
    ("partition_drift", A.partition_drift_job, H.PARTITION_DRIFT_SQL, 2),
    ("daily_close", A.daily_close_job, H.DAILY_CLOSE_SQL, 2),
    ("price_index", A.price_index_job, M.PRICE_INDEX_SQL, 2),
    ("volatility_metrics", A.volatility_metrics_job, M.VOLATILITY_METRICS_SQL, 2),
    ("hourly_returns", A.hourly_returns_job, M.HOURLY_RETURNS_SQL, 2),
    ("rolling_beta", A.rolling_beta_job, M.ROLLING_BETA_SQL, 2),
    ("rolling_correlation", A.rolling_correlation_job, M.ROLLING_CORRELATION_SQL, 2),
    ("multi_horizon_volatility", A.multi_horizon_volatility_job, CAL.MULTI_HORIZON_VOLATILITY_SQL, 2),
    ("multi_horizon_beta", A.multi_horizon_beta_job, CAL.MULTI_HORIZON_BETA_SQL, 2),
    ("ols_beta", A.ols_beta_job, M.OLS_BETA_SQL, 1),
    ("max_drawdown", A.max_drawdown_job, M.MAX_DRAWDOWN_SQL, 1),
    ("compare_performance", A.compare_performance_job, A.COMPARE_PERFORMANCE_SQL, 2),
    ("latest_beta", A.latest_beta_job, A.LATEST_BETA_SQL, 1),
    ("most_volatile", A.most_volatile_job, A.MOST_VOLATILE_SQL, 1),
    ("period_returns", A.period_returns_job, A.PERIOD_RETURNS_SQL, 1),
    ("return_correlations", A.return_correlations_job, C.RETURN_CORRELATIONS_SQL, 2),
    ("latest_snapshot_rows", PS.latest_snapshot_rows_job, SN.LATEST_SNAPSHOT_ROWS_SQL, 2),
    ("latest_volume_share", PS.latest_volume_share_job, SN.LATEST_VOLUME_SHARE_SQL, 1),
    ("volume_share_history", PS.volume_share_history_job, SN.VOLUME_SHARE_HISTORY_SQL, 2),
    ("universe_changes", PS.universe_changes_job, SN.UNIVERSE_CHANGES_SQL, 2),
    ("rank_tenure", PS.rank_tenure_job, SN.RANK_TENURE_SQL, 1),
    ("price_consistency", PS.price_consistency_job, SN.PRICE_CONSISTENCY_SQL, 2),
    ("missing_history", PS.missing_history_job, SN.MISSING_HISTORY_SQL, 1),
    ("catalog_products", PU.catalog_products_job, L.CATALOG_PRODUCTS_SQL, 2),
    ("parse_stats", PU.parse_stats_job, L.PARSE_STATS_SQL, 2),
    ("parse_ticker", PU.parse_ticker_job, L.PARSE_TICKER_SQL, 2),
    ("rank_universe", PU.rank_universe_job, PU.RANK_UNIVERSE_SQL, 2),
    ("backfill_plan", PU.backfill_plan_job, PU.BACKFILL_PLAN_SQL, 3),
    ("candle_rows", PU.candle_rows_job, L.CANDLE_ROWS_SQL, None),
    ("backfill_counts", PU.backfill_counts_job, L.BACKFILL_COUNTS_SQL, 3),
    ("reconcile_candles", PU.reconcile_candles_job, R.RECONCILE_CANDLES_SQL, 2),
    ("daily_beta", A.daily_beta_job, M.DAILY_BETA_SQL, 2),
    ("rolling_sharpe", A.rolling_sharpe_job, RP.ROLLING_SHARPE_SQL, 2),
    ("hour_of_day_profile", A.hour_of_day_profile_job, RP.HOUR_OF_DAY_PROFILE_SQL, 2),
    ("universe_index", A.universe_index_job, RP.UNIVERSE_INDEX_SQL, 1),
    ("snapshot_rank_moves", PS.snapshot_rank_moves_job, SN.SNAPSHOT_RANK_MOVES_SQL, 2),
    ("stale_prices", A.stale_prices_job, Q.STALE_PRICES_SQL, 2),
    ("repair_history", MT.repair_history_job, Q.REPAIR_HISTORY_SQL, 2),
    ("momentum_backtest", A.momentum_backtest_job, PF.MOMENTUM_BACKTEST_SQL, 2),
    ("downturn_performance", A.downturn_performance_job, PF.DOWNTURN_PERFORMANCE_SQL, 3),
    ("product_history", PU.product_history_job, PD.PRODUCT_HISTORY_SQL, 2),
    ("ranking_effect", A.ranking_effect_job, PF.RANKING_EFFECT_SQL, 2),
    ("daily_bars", PU.daily_bars_job, BR.DAILY_BARS_SQL, 2),
    ("market_liquidity", PU.market_liquidity_job, BR.MARKET_LIQUIDITY_SQL, 2),
    ("fill_history", PRS.fill_history_job, RS.FILL_HISTORY_SQL, 2),
    ("restore_snapshots", PRS.restore_snapshots_job, PRS.RESTORE_SNAPSHOTS_SQL, None),
    ("beta_regimes", A.beta_regimes_job, RP.BETA_REGIMES_SQL, 1),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key_len", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, folder, name, job, sql, key_len):
    import os
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    compare(job(spark, d), duck(d), sql, key_len=key_len, label=f"{name}@{folder}")
