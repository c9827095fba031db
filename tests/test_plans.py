"""Physical plans: no Python in the JVM-side metrics, filters in the scan, no
single-partition exchange in the per-pair metrics."""

import pytest

from candela.plans import analytics as A
from candela.plans import topics as T
from candela.plans import universe as PU


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [A.price_index_job, A.volatility_metrics_job, A.hourly_returns_job,
                                 A.rolling_beta_job, A.rolling_correlation_job, A.max_drawdown_job,
                                 A.ols_beta_job, A.daily_close_job])
def test_metric_plans_stay_in_the_jvm(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in text
    assert "SinglePartition" not in text


def test_id_filter_reaches_the_scan(spark, sf_small):
    text = plan_text(A.compare_performance_job(spark, sf_small, ids=["BTC-USD"]))
    scans = [line for line in text.split("\n") if "FileScan parquet" in line and "close" in line]
    assert scans and all("EqualTo(id,BTC-USD)" in line or "In(id" in line for line in scans)


def test_window_stages_are_keyed_by_pair_and_bucket(spark, sf_small):
    text = plan_text(A.volatility_metrics_job(spark, sf_small))
    windows = [line for line in text.split("\n") if line.strip().startswith("+- Window") or
               line.strip().startswith("Window [")]
    assert windows
    assert all("_bucket" in line for line in windows if "windowspecdefinition(id" in line)


@pytest.mark.parametrize("job, calls", [(T.quarantine_rejects_job, 3), (T.ingestion_counts_job, 3), (PU.candle_rows_job, 2),
                                        (PU.parse_stats_job, 1), (PU.parse_ticker_job, 1), (PU.catalog_products_job, 5)])
def test_each_payload_is_parsed_once(spark, sf_small, job, calls):
    """Topic values: once per topic, and once for the kind of the candle time. Catalog pages: text and kind, to count and to read entries."""
    text = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json(") + text.count("jsontostructs(") <= calls
