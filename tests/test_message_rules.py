"""Topic normalisation against a record-by-record Python statement of the rules.

The Python side parses each record with the standard ``json`` module and
applies the loading rules directly; every record of both topics in the dirty
dump and in a scale folder must get the same verdict and the same fields.
"""

import datetime as dt
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from candela.operators import messages as MS
from candela.sources.tables import TOPIC_LOG, read_table
from tests.conftest import data_root

AS_OF = dt.date(2026, 7, 1)
MIN_TS, MAX_TS = -62135596800, 253402300799


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip()
        if re.fullmatch(r"[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|nan|NaN|inf|Infinity|-Infinity)", t):
            return float(t.replace("Infinity", "inf"))
    return None


def _iso(v):
    if not isinstance(v, str):
        return None
    try:
        d = dt.datetime.fromisoformat(v.strip())
    except ValueError:
        return None
    if d.tzinfo is not None:
        d = d.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return d


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else (
        "true" if v is True else "false" if v is False else repr(v) if isinstance(v, float) else str(v))


def _parse(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def candle_rule(value):
    obj = _parse(value)
    if obj is None:
        return ("not a JSON object",)
    ident = obj.get("id")
    if ident is None or ident == "":
        return ("missing id",)
    ts = obj.get("timestamp")
    if ts is None or ts == "":
        return ("missing timestamp",)
    num = _number(ts)
    if num is not None:
        if math.isnan(num) or math.isinf(num) or abs(num) >= 9.0e18:
            return ("bad timestamp",)
        secs = int(num)
        if not MIN_TS <= secs <= MAX_TS:
            return ("bad timestamp",)
        when = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs)
    else:
        when = _iso(ts)
        if when is None:
            return ("bad timestamp",)
    epoch_like = (isinstance(ts, (int, float)) and not isinstance(ts, bool) and ts != 0) or (
        isinstance(ts, str) and re.fullmatch(r"[0-9]+", ts) is not None)
    close = _number(obj.get("close"))
    return (None, _text(ident), when, close, _iso(obj.get("ingestion_timestamp")),
            when.date() if epoch_like else AS_OF)


def snapshot_rule(value):
    obj = _parse(value)
    if obj is None:
        return ("not a JSON object",)
    ident = obj.get("id")
    if ident is None or ident == "":
        return ("missing id",)
    ident = _text(ident)
    if "base_currency" not in obj and "-" in ident:
        base, quote = ident.split("-", 1)
    else:
        base, quote = _text(obj.get("base_currency")), _text(obj.get("quote_currency"))
    rank = _number(obj.get("rank"))
    rank = int(rank) if rank is not None and math.isfinite(rank) and rank == math.floor(rank) else None
    return (None, ident, base, quote, _text(obj.get("display_name")), _text(obj.get("status")),
            _number(obj.get("volume_30d")), _number(obj.get("price")), rank, _iso(obj.get("ingestion_timestamp")),
            AS_OF)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rules_match(spark, folder):
    records = read_table(spark, os.path.join(data_root(), folder), TOPIC_LOG)
    as_of = F.lit(AS_OF.isoformat()).cast("date")
    cases = [("market-data-historical", MS.normalize_candles, candle_rule, MS.CANDLE_TABLE_COLUMNS),
             ("market-data", MS.normalize_snapshots, snapshot_rule, MS.SNAPSHOT_TABLE_COLUMNS)]
    for topic, normalize, rule, cols in cases:
        got = normalize(records.filter(F.col("topic") == topic), as_of).select(
            "kafka_partition", "kafka_offset", "value", "reason", *cols).collect()
        bad = []
        for r in got:
            want = rule(r["value"])
            have = (r["reason"],) if r["reason"] is not None else (None, *[r[c] for c in cols])
            if len(want) != len(have) or not all(same(x, y) for x, y in zip(have, want)):
                bad.append((bytes(r["value"] or b"")[:200], have, want))
        assert not bad, f"{topic}@{folder}: {len(bad)} of {len(got)} differ, e.g. {bad[:3]}"
