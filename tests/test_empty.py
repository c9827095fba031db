"""Every candle operator accepts an empty series and returns no rows."""

import pytest

from candela.operators import calendar as CAL
from candela.operators import correlations as C
from candela.operators import history as H
from candela.operators import metrics as M
from candela.operators import reports as RP
from candela.sources.tables import CANDLE_HISTORY, SCHEMAS


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMAS[CANDLE_HISTORY])


@pytest.mark.parametrize("op", [
    H.dedupe_history, H.history_profile, H.candle_gaps, H.late_arrivals, H.partition_drift, H.daily_close,
    M.price_index, M.volatility_metrics, M.hourly_returns, M.rolling_beta, M.rolling_correlation, M.max_drawdown,
    M.drawdown_recovery,
    CAL.multi_horizon_volatility, CAL.multi_horizon_beta,
    lambda s: M.ewma_volatility(M.hourly_returns(s)),
    lambda s: M.approx_return_quantiles(M.hourly_returns(s)),
    lambda s: C.return_correlations(M.hourly_returns(s)),
    lambda s: RP.rolling_sharpe(M.hourly_returns(s)),
    lambda s: M.daily_beta(H.daily_close(s)),
])
def test_empty_series(empty, op):
    assert op(empty).count() == 0
