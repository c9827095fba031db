"""Hand-worked series, rankings, messages and ranges.

Every candle analytic is also run with two-hour buckets, so that almost every
frame borrows rows from earlier buckets; results must not change.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from candela.operators import metrics as M
from candela.operators import messages as MS
from candela.operators import universe as U
from candela.sources import landed as L

T0 = dt.datetime(2024, 1, 1)
# Made-up hourly closes for the test: a benchmark, a levered copy, a flat, a
# gapped, a null-laden and a zero-starting series.
SERIES = {
    "BTC-USD": [100, 110, 99, 118.8, 118.8],
    "LEV-USD": [50, 60, 48, 67.2, 67.2],
    "FLAT-USD": [1, 1, 1, 1, 1],
    "GAP-USD": [10, 11, "-", 13.2, 13.2],
    "NUL-USD": [None, 20, 22, None, 30],
    "ZERO-USD": [0, 5, 10, 5, 10],
}
BUCKETS = [28 * 86400, 7200]


@pytest.fixture(scope="module")
def candles(spark):
    rows = []
    for pair, closes in SERIES.items():
        for h, c in enumerate(closes):
            if c == "-":
                continue
            rows.append((pair, T0 + dt.timedelta(hours=h), None if c is None else float(c), None, T0.date()))
    return spark.createDataFrame(rows, "id string, timestamp timestamp, close double, "
                                       "ingestion_timestamp timestamp, partition_date date")


def by_hour(df, pair, column):
    out = {}
    for r in df.filter(F.col("id") == pair).collect():
        out[int((r["timestamp"] - T0).total_seconds() // 3600)] = r[column]
    return [out.get(h, "-") for h in range(5)]


def close(a, b):
    if a is None or b is None or a == "-" or b == "-":
        return a == b
    return abs(a - b) <= 1e-6 * max(1, abs(b))


def check(got, want):
    assert len(got) == len(want) and all(close(a, b) for a, b in zip(got, want)), (got, want)


@pytest.mark.parametrize("bucket", BUCKETS)
def test_price_index(candles, bucket):
    df = M.price_index(candles, bucket)
    check(by_hour(df, "BTC-USD", "price_index"), [100, 110, 99, 118.8, 118.8])
    check(by_hour(df, "LEV-USD", "price_index"), [100, 120, 96, 134.4, 134.4])
    check(by_hour(df, "GAP-USD", "price_index"), [100, 110, "-", 132, 132])
    check(by_hour(df, "NUL-USD", "price_index"), [None] * 5)
    check(by_hour(df, "ZERO-USD", "price_index"), [None] * 5)


@pytest.mark.parametrize("bucket", BUCKETS)
def test_volatility(candles, bucket):
    df = M.volatility_metrics(candles, 2, bucket)
    check(by_hour(df, "BTC-USD", "volatility_2d"), [None, 7.071068, 6.082763, 9.920349, 11.431535])
    check(by_hour(df, "FLAT-USD", "volatility_2d"), [None, 0, 0, 0, 0])
    check(by_hour(df, "NUL-USD", "volatility_2d"), [None, None, 1.414214, 1.414214, 5.656854])
    check(by_hour(df, "BTC-USD", "coefficient_variation_2d"), [None, 0.067344, 0.059056, 0.09079, 0.101885])
    check(by_hour(df, "BTC-USD", "price_range_2d"), [0, 10, 11.111111, 20, 20])
    check(by_hour(df, "ZERO-USD", "price_range_2d"), [None, None, None, 100, 100])


@pytest.mark.parametrize("bucket", BUCKETS)
def test_returns(candles, bucket):
    df = M.hourly_returns(candles, bucket)
    check(by_hour(df, "BTC-USD", "simple_return"), ["-", 0.1, -0.1, 0.2, 0])
    check(by_hour(df, "NUL-USD", "simple_return"), ["-", "-", 0.1, None, "-"])
    check(by_hour(df, "ZERO-USD", "simple_return"), ["-", None, 1, -0.5, 1])


@pytest.mark.parametrize("bucket", BUCKETS)
def test_beta(candles, bucket):
    df = M.rolling_beta(candles, 30, bucket_seconds=bucket)
    check(by_hour(df, "BTC-USD", "beta_30d"), ["-", None, 1, 1, 1])
    check(by_hour(df, "LEV-USD", "beta_30d"), ["-", None, 2, 2, 2])
    check(by_hour(df, "FLAT-USD", "beta_30d"), ["-", None, None, None, None])
    check(by_hour(df, "GAP-USD", "beta_30d"), ["-", None, "-", 1, 1])
    check(by_hour(df, "NUL-USD", "beta_30d"), ["-", "-", None, None, "-"])
    check(by_hour(df, "ZERO-USD", "beta_30d"), ["-", None, None, -6.943651, -6.338657])


@pytest.mark.parametrize("bucket", BUCKETS)
def test_correlation_of_benchmark_is_one(candles, bucket):
    df = M.rolling_correlation(candles, 30, bucket_seconds=bucket)
    check(by_hour(df, "BTC-USD", "correlation_30d"), ["-", None, 1, 1, 1])
    check(by_hour(df, "LEV-USD", "correlation_30d"), ["-", None, 1, 1, 1])


def test_doubled_returns_give_beta_two(spark, candles):
    lev = candles.filter(F.col("id") == "BTC-USD").withColumn("id", F.lit("DBL-USD"))
    # Doubling every return: close_k = 100 * prod(1 + 2 r_j) over the benchmark's returns.
    closes = [100.0]
    btc = SERIES["BTC-USD"]
    for a, b in zip(btc, btc[1:]):
        closes.append(closes[-1] * (1 + 2 * (b - a) / a))
    rows = [("DBL-USD", T0 + dt.timedelta(hours=h), c, None, T0.date()) for h, c in enumerate(closes)]
    dbl = spark.createDataFrame(rows, lev.schema)
    df = M.rolling_beta(candles.filter(F.col("id") == "BTC-USD").unionByName(dbl), 30)
    check(by_hour(df, "DBL-USD", "beta_30d"), ["-", None, 2, 2, 2])


def test_index_is_scale_invariant(spark, candles):
    scaled = candles.withColumn("close", F.col("close") * 7.5)
    a = {(r.id, r.timestamp): r.price_index for r in M.price_index(candles).collect()}
    b = {(r.id, r.timestamp): r.price_index for r in M.price_index(scaled).collect()}
    assert a.keys() == b.keys()
    assert all(close(b[k], a[k]) for k in a)


def test_results_ignore_bucket_size_on_real_history(spark, sf_small):
    """Halo rows make bucketed windows equal to one window per pair."""
    from candela.plans.analytics import candle_series
    s = candle_series(spark, sf_small).persist()
    for small, big in [(M.volatility_metrics(s, 7, 3 * 3600), M.volatility_metrics(s, 7)),
                       (M.rolling_beta(s, 30, bucket_seconds=5 * 3600), M.rolling_beta(s, 30)),
                       (M.hourly_returns(s, 3600), M.hourly_returns(s))]:
        assert small.exceptAll(big).count() == 0 and big.exceptAll(small).count() == 0
    s.unpersist()


# ---------------------------------------------------------------- ranking

def _catalog(spark, entries, date=dt.date(2024, 2, 1)):
    body = json.dumps(entries)
    return spark.createDataFrame([(date, 0, dt.datetime(2024, 2, 1, 0, 5), 200, body)],
                                 "snapshot_date date, page bigint, fetched_at timestamp, status_code int, body string")


def _lookups(spark, rows, date=dt.date(2024, 2, 1)):
    out = [(date, e, i, dt.datetime(2024, 2, 1, 0, 6), s, b) for e, i, s, b in rows]
    return spark.createDataFrame(out, "snapshot_date date, endpoint string, id string, fetched_at timestamp, "
                                      "status_code int, body string")


@pytest.fixture(scope="module")
def ranking_inputs(spark):
    # Made-up catalog, stats and ticker responses for the test.
    def q(i, quote="USD"):
        return {"id": i, "base_currency": i.split("-")[0], "quote_currency": quote, "display_name": i,
                "status": "online"}

    entries = [q("BTC-USD"), q("ETH-EUR", "EUR"), q("AAA-USD"), {"quote_currency": "USD"}, q("BBB-USD"),
               q("CCC-USD"), q("DDD-USD"), q("EEE-USD"), q("FFF-USD"), q("GGG-USD"), q("HHH-USD"), q("III-USD")]
    def stats(v):
        return json.dumps({"volume_30day": v})

    look = [
        ("stats", "BTC-USD", 200, stats("10")), ("ticker", "BTC-USD", 200, json.dumps({"price": "100"})),
        ("stats", "ETH-EUR", 200, stats("500")), ("ticker", "ETH-EUR", 200, json.dumps({"price": "100"})),
        ("stats", "AAA-USD", 200, stats("50")), ("ticker", "AAA-USD", 200, json.dumps({"price": "20"})),
        ("stats", "BBB-USD", 500, None), ("ticker", "BBB-USD", 200, json.dumps({"price": "1"})),
        ("stats", "CCC-USD", 200, stats("999")), ("ticker", "CCC-USD", 500, None),
        ("stats", "DDD-USD", 200, json.dumps({"open": "1"})), ("ticker", "DDD-USD", 200, json.dumps({"price": "5"})),
        ("stats", "EEE-USD", 200, stats(None)), ("ticker", "EEE-USD", 200, json.dumps({"price": "5"})),
        ("stats", "FFF-USD", 200, stats("2000")), ("ticker", "FFF-USD", 200, json.dumps({"price": "1"})),
        ("stats", "GGG-USD", 200, stats("7")), ("ticker", "GGG-USD", 200, json.dumps({"bid": "1"})),
        ("stats", "HHH-USD", 200, stats("1")), ("ticker", "HHH-USD", 200, json.dumps({"price": "1"})),
        ("stats", "III-USD", 200, stats("9999")), ("ticker", "III-USD", 200, json.dumps({"price": "1"})),
    ]
    lookups = _lookups(spark, look)
    return L.catalog_entries(_catalog(spark, entries)), L.parse_stats(lookups), L.parse_ticker(lookups)


def test_ranking(ranking_inputs):
    products, stats, tickers = ranking_inputs
    got = {r.id: (r.rank, r.volume_30d, r.price) for r in U.rank_universe(products, stats, tickers, 20).collect()}
    assert {k: v[0] for k, v in got.items()} == {"III-USD": 1, "FFF-USD": 2, "BTC-USD": 3, "AAA-USD": 4,
                                                 "HHH-USD": 5, "CCC-USD": 6, "DDD-USD": 7, "GGG-USD": 8}
    assert got["CCC-USD"][2] is None
    assert got["DDD-USD"][1] == 0.0
    assert got["GGG-USD"][2] == 0.0


def test_candidate_cap(ranking_inputs):
    products, stats, tickers = ranking_inputs
    got = [(r.id, r.rank) for r in U.rank_universe(products, stats, tickers, 1).collect()]
    assert got == [("FFF-USD", 1)]


def test_snapshot_message_keeps_entry_fields(spark, ranking_inputs):
    products, stats, tickers = ranking_inputs
    ranked = U.rank_universe(products, stats, tickers, 20)
    msgs = {r.key: json.loads(r.value) for r in
            U.snapshot_messages(ranked, F.lit(dt.datetime(2024, 2, 1, 0, 5)).cast("timestamp")).collect()}
    assert msgs["BTC-USD"] == {"id": "BTC-USD", "base_currency": "BTC", "quote_currency": "USD",
                               "display_name": "BTC-USD", "status": "online", "volume_30d": 10.0, "rank": 3,
                               "price": 100.0, "ingestion_timestamp": "2024-02-01T00:05:00"}
    assert "price" not in msgs["CCC-USD"]


# ---------------------------------------------------------------- messages

def _records(spark, topic, values):
    rows = [(topic, 0, i, dt.datetime(2024, 2, 1), None, None if v is None else v.encode())
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, kafka_partition bigint, kafka_offset bigint, "
                                       "kafka_timestamp timestamp, key binary, value binary")


def as_of():
    return F.lit("2024-02-01").cast("date")


def test_snapshot_messages(spark):
    # Made-up messages for the test, some deliberately malformed.
    values = ['{"id":"BTC-USD","price":"1.5","volume_30d":2}', '{"id":"A-B-C"}', '{"id":"A-B","quote_currency":"X"}',
              '{"id":"A-B","base_currency":null}', '{"id":"AB","price":"abc","extra":1}', '{"price":1}',
              '{"id":null}', '[1]', '{bad', None]
    n = MS.normalize_snapshots(_records(spark, "market-data", values), as_of()).orderBy("kafka_offset").collect()
    assert (n[0].base_currency, n[0].quote_currency, n[0].price, n[0].volume_30d, n[0].rank) == ("BTC", "USD", 1.5, 2.0, None)
    assert n[0].partition_date == dt.date(2024, 2, 1)
    assert (n[1].base_currency, n[1].quote_currency) == ("A", "B-C")
    assert (n[2].base_currency, n[2].quote_currency) == ("A", "B")
    assert (n[3].base_currency, n[3].quote_currency) == (None, None)
    assert (n[4].base_currency, n[4].quote_currency, n[4].price, n[4].reason) == (None, None, None, None)
    assert [r.reason for r in n[5:]] == ["missing id", "missing id", "not a JSON object", "not a JSON object",
                                         "not a JSON object"]


def test_candle_messages(spark):
    # Made-up messages for the test, some deliberately malformed.
    values = ['{"id":"A-B","timestamp":1704067200,"close":"1.5"}',
              '{"id":"A-B","timestamp":"1704153599","close":"x"}',
              '{"id":"A-B","timestamp":0,"close":1}',
              '{"id":"A-B","timestamp":"2024-01-01T00:00:00","close":1}',
              '{"id":"A-B","close":1}',
              '{"id":"A-B","timestamp":9223372036854775}']
    n = MS.normalize_candles(_records(spark, "market-data-historical", values), as_of()).orderBy("kafka_offset").collect()
    assert (n[0].timestamp, n[0].close, n[0].partition_date) == (dt.datetime(2024, 1, 1), 1.5, dt.date(2024, 1, 1))
    assert (n[1].timestamp, n[1].close, n[1].partition_date) == (dt.datetime(2024, 1, 1, 23, 59, 59), None,
                                                                 dt.date(2024, 1, 1))
    assert (n[2].timestamp, n[2].partition_date) == (dt.datetime(1970, 1, 1), dt.date(2024, 2, 1))
    assert (n[3].timestamp, n[3].partition_date) == (dt.datetime(2024, 1, 1), dt.date(2024, 2, 1))
    assert [r.reason for r in n] == [None, None, None, None, "missing timestamp", "bad timestamp"]


# ---------------------------------------------------------------- backfill ranges

@pytest.mark.parametrize("days,lengths", [(0, []), (10, [7, 3]), (14, [7, 7]), (365, [7] * 52 + [1])])
def test_backfill_ranges(spark, days, lengths):
    as_of = F.lit(dt.datetime(2024, 2, 1, 0, 5)).cast("timestamp")
    base = spark.createDataFrame([(1, "A-B")], "rank bigint, id string")
    rows = U.backfill_ranges(base, as_of, days).orderBy("range_no").collect()
    got = [round((r.range_end - r.range_start).total_seconds() / 86400, 6) for r in rows]
    assert got == lengths
    if rows:
        assert rows[0].range_start == dt.datetime(2024, 2, 1, 0, 5) - dt.timedelta(days=days)
        assert rows[-1].range_end == dt.datetime(2024, 2, 1, 0, 5)
        assert all(a.range_end == b.range_start for a, b in zip(rows, rows[1:]))


def test_conform_schema_drops_and_fills(spark):
    df = spark.createDataFrame([("A-B", "1.5", "x")], "id string, close string, extra string")
    out = MS.conform_schema(df, "id STRING, close DOUBLE, partition_date DATE")
    assert out.columns == ["id", "close", "partition_date"]
    assert out.first() == ("A-B", 1.5, None)


def test_planned_responses_keep_requested_ranges(spark):
    t = dt.datetime(2024, 1, 1)
    responses = spark.createDataFrame(
        [("A-B", t, t + dt.timedelta(days=7), "x"), ("C-D", t, t + dt.timedelta(days=7), "y"),
         ("A-B", t + dt.timedelta(days=7), t + dt.timedelta(days=14), "z")],
        "id string, range_start timestamp, range_end timestamp, body string")
    plan = spark.createDataFrame([(1, "A-B", 0, t, t + dt.timedelta(days=7))],
                                 "rank bigint, id string, range_no bigint, range_start timestamp, range_end timestamp")
    assert [r.body for r in U.planned_responses(responses, plan).collect()] == ["x"]


def test_frame_blocks_cover_rows_within_budget(monkeypatch):
    import numpy as np

    from candela.operators import calendar as CAL
    monkeypatch.setattr(CAL, "_CELLS", 50)
    ts = np.cumsum(np.full(200, 3600 * 10**9))
    starts = CAL._frame_starts(ts, 7 * 3600 * 10**9)
    blocks = list(CAL._blocks(starts, 5, len(ts)))
    assert blocks[0][0] == 5 and blocks[-1][1] == len(ts)
    assert all(a[1] == b[0] for a, b in zip(blocks, blocks[1:]))
    for lo, hi in blocks:
        width = int((np.arange(lo, hi) - starts[lo:hi]).max()) + 1
        assert (hi - lo) * width <= 50 or hi - lo == 1
    frames = CAL._frames(ts.astype(float), starts, 10, 12)
    assert np.isnan(frames[0, 0]) or frames.shape[1] == 8
