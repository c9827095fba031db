"""Landed exchange API responses: product catalog, stats, tickers and candles.

The exchange client lands each response as a row (request columns, HTTP status
and the raw body). These readers turn the bodies into typed rows with Spark's
JSON functions, so parsing runs inside the scan stage on every executor.
A failed request is a non-200 status or a null body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.expressions import (computed_once, epoch_seconds_to_timestamp, granularity_seconds, json_field,
                                           lenient_double, strict_json, truncated_epoch_seconds)

CATALOG_FIELDS = ["id", "base_currency", "quote_currency", "display_name", "status"]


def catalog_entries(catalog_responses: DataFrame) -> DataFrame:
    """One row per product entry of each successful catalog response.

    ``catalog_pos`` numbers the entries of a snapshot date from 0 in page
    order, then array order: the entry's index in its page plus the sizes of
    the date's earlier pages, which come from a window over one row per page.
    No window ever holds a whole day's entries. ``element`` keeps the entry's
    JSON text for publishing it unchanged.
    """
    # A text element may itself hold JSON; only elements that were sent as objects are products.
    objects = F.transform(strict_json("body", "array<variant>"), lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    ok = (computed_once(catalog_responses.filter((F.col("status_code") == 200) & F.col("body").isNotNull()),
                        _arr=strict_json("body", "array<string>"), _object=objects)
          .filter(F.col("_arr").isNotNull()))
    earlier = Window.partitionBy("snapshot_date").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    pages = (ok.select("snapshot_date", "page", F.size("_arr").alias("_n"))
             .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("bigint"))
             .select("snapshot_date", "page", "_offset"))
    entries = (ok.select("snapshot_date", "page", F.posexplode(F.arrays_zip("_arr", "_object")).alias("_idx", "_e"))
               .select("snapshot_date", "page", "_idx", F.when(F.col("_e._object"), F.col("_e._arr")).alias("element")))
    return (computed_once(entries, _m=F.from_json("element", "map<string,string>")).join(pages, ["snapshot_date", "page"], "inner")
            .withColumn("catalog_pos", (F.col("_offset") + F.col("_idx")).cast("bigint"))
            .select("snapshot_date", "catalog_pos", "page",
                    *[json_field(F.col("_m"), f).alias(f) for f in CATALOG_FIELDS],
                    F.when(F.col("_m").isNotNull(), F.col("element")).alias("element")))


def catalog_products(catalog_responses: DataFrame) -> DataFrame:
    return catalog_entries(catalog_responses).drop("element")


CATALOG_PRODUCTS_SQL = """
WITH ok AS (SELECT snapshot_date, page, body FROM catalog_responses
            WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT snapshot_date, page, g.i AS idx, json_extract(body, '$[' || g.i || ']') AS el
      FROM ok, LATERAL (SELECT unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i) g)
SELECT snapshot_date,
       (row_number() OVER (PARTITION BY snapshot_date ORDER BY page, idx) - 1) AS catalog_pos,
       page,
       CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.id') END AS id,
       CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.base_currency') END AS base_currency,
       CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.quote_currency') END AS quote_currency,
       CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.display_name') END AS display_name,
       CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.status') END AS status
FROM e
"""


def _chosen_lookup(lookup_responses: DataFrame, endpoint: str) -> DataFrame:
    """Per ``(snapshot_date, id)``: the latest fetch; among equal times a
    successful one with a body, then the greatest body text."""
    rows = lookup_responses.filter(F.col("endpoint") == endpoint)
    ok = (F.col("status_code") == 200) & F.col("body").isNotNull()
    order = F.struct(F.col("fetched_at"), ok.alias("_ok"), F.col("body"))
    pick = F.max_by(F.struct("status_code", "body"), order).alias("_r")
    return (rows.groupBy("snapshot_date", "id").agg(pick)
            .select("snapshot_date", "id", F.col("_r.status_code").alias("status_code"),
                    F.col("_r.body").alias("body")))


def parse_stats(lookup_responses: DataFrame) -> DataFrame:
    """30-day volume per pair and snapshot date from the chosen stats response.

    An absent ``volume_30day`` key counts as 0; a null or non-numeric value,
    a failed request or a body that is not a JSON object drops the pair.
    """
    chosen = _chosen_lookup(lookup_responses, "stats")
    has_key = F.array_contains(F.map_keys(F.col("_m")), "volume_30day")
    volume = F.when(~has_key, F.lit(0.0)).otherwise(lenient_double(json_field(F.col("_m"), "volume_30day")))
    return (computed_once(chosen.filter(F.col("status_code") == 200), _m=strict_json("body", "map<string,string>"))
            .filter(F.col("_m").isNotNull())
            .withColumn("volume_30d", volume)
            .filter(F.col("volume_30d").isNotNull())
            .select("snapshot_date", "id", "volume_30d"))


def parse_ticker(lookup_responses: DataFrame) -> DataFrame:
    """Price per pair and snapshot date from the chosen ticker response.

    Every pair with a ticker row is kept. A failed, unparsable or empty
    response gives a null price; a non-empty object without ``price`` gives 0.
    """
    chosen = _chosen_lookup(lookup_responses, "ticker")
    fields = strict_json(F.when(F.col("status_code") == 200, F.col("body")), "map<string,string>")
    has_key = F.array_contains(F.map_keys(F.col("_m")), "price")
    price = (F.when(F.col("_m").isNull() | (F.size(F.col("_m")) == 0), F.lit(None).cast("double"))
             .when(~has_key, F.lit(0.0))
             .otherwise(lenient_double(json_field(F.col("_m"), "price"))))
    return computed_once(chosen, _m=fields).select("snapshot_date", "id", price.alias("price"))


_LOOKUP_PICK_SQL = """
SELECT snapshot_date, id, status_code, body FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, id
      ORDER BY fetched_at DESC, (status_code = 200 AND body IS NOT NULL) DESC, body DESC NULLS LAST) AS rn
  FROM lookup_responses WHERE endpoint = '{endpoint}')
WHERE rn = 1
"""

PARSE_STATS_SQL = f"""
WITH c AS ({_LOOKUP_PICK_SQL.format(endpoint='stats')}),
o AS (SELECT * FROM c WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT snapshot_date, id,
       CASE WHEN json_extract(body, '$.volume_30day') IS NULL AND NOT list_contains(json_keys(body), 'volume_30day') THEN 0.0
            ELSE TRY_CAST(json_extract_string(body, '$.volume_30day') AS DOUBLE) END AS volume_30d
FROM o
WHERE NOT list_contains(json_keys(body), 'volume_30day')
   OR TRY_CAST(json_extract_string(body, '$.volume_30day') AS DOUBLE) IS NOT NULL
"""

PARSE_TICKER_SQL = f"""
WITH c AS ({_LOOKUP_PICK_SQL.format(endpoint='ticker')})
SELECT snapshot_date, id,
       CASE WHEN status_code <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
                 OR len(json_keys(body)) = 0 THEN NULL
            WHEN NOT list_contains(json_keys(body), 'price') THEN 0.0
            ELSE TRY_CAST(json_extract_string(body, '$.price') AS DOUBLE) END AS price
FROM c
"""


def candle_payloads(candle_responses: DataFrame) -> DataFrame:
    """Candle responses with their parsed arrays and a usability verdict.

    ``_candles`` holds the candles as arrays of text, ``_raw`` as arrays of
    typed JSON values. ``usable`` is a 200 status with a body that parses as an
    array of arrays; ``short`` marks usable responses with a candle of fewer than
    five elements, which publish nothing.
    """
    arr = strict_json("body", "array<array<string>>")
    raw = strict_json("body", "array<array<variant>>")
    usable = ((F.col("status_code") == 200) & F.col("_candles").isNotNull()
              & F.forall(F.col("_candles"), lambda c: c.isNotNull()))
    short = usable & F.exists(F.col("_candles"), lambda c: F.size(c) < 5)
    return (computed_once(candle_responses, _candles=arr, _raw=raw)
            .withColumn("usable", usable).withColumn("short", short))


def candle_rows(candle_responses: DataFrame) -> DataFrame:
    """Typed ``(time, close)`` rows of every usable candle response, repeats kept."""
    p = candle_payloads(candle_responses).filter(F.col("usable") & ~F.col("short"))
    c = p.select("id", "range_start", "fetched_at", "granularity", F.explode("_candles").alias("_c"))
    secs = truncated_epoch_seconds(F.get(F.col("_c"), 0))
    return c.select("id", "range_start", "fetched_at",
                    granularity_seconds(F.col("granularity")).alias("granularity_seconds"),
                    epoch_seconds_to_timestamp(secs).alias("timestamp"),
                    lenient_double(F.get(F.col("_c"), 4)).alias("close"))


def backfill_counts(candle_responses: DataFrame) -> DataFrame:
    """Per pair and requested range: fetches, failures, short responses, candles."""
    p = candle_payloads(candle_responses)
    good = F.col("usable") & ~F.col("short")
    return p.groupBy("id", "range_start", "range_end").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~F.col("usable")).alias("failed"),
        F.count_if(F.col("short")).alias("short"),
        F.coalesce(F.sum(F.when(good, F.size("_candles"))), F.lit(0)).cast("bigint").alias("candles"))


_CANDLE_PAYLOADS_SQL = """
SELECT *,
       usable AND list_contains(list_transform(candles, lambda c: json_array_length(c) < 5), true) AS short
FROM (
  SELECT r.*, json_extract(body, '$[*]') AS candles,
         coalesce(status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
                  AND NOT list_contains(list_transform(json_extract(body, '$[*]'), lambda c: json_type(c) = 'ARRAY'), false),
                  false) AS usable
  FROM candle_responses r)
"""

CANDLE_ROWS_SQL = f"""
WITH p AS ({_CANDLE_PAYLOADS_SQL}),
c AS (SELECT id, range_start, fetched_at, granularity, unnest(candles) AS c FROM p WHERE usable AND NOT short)
SELECT id, range_start, fetched_at,
       CASE granularity WHEN 'ONE_MINUTE' THEN 60 WHEN 'FIVE_MINUTE' THEN 300 WHEN 'FIFTEEN_MINUTE' THEN 900
            WHEN 'ONE_HOUR' THEN 3600 WHEN 'SIX_HOUR' THEN 21600 WHEN 'ONE_DAY' THEN 86400
            ELSE TRY_CAST(granularity AS BIGINT) END AS granularity_seconds,
       to_timestamp(trunc(TRY_CAST(json_extract_string(c, '$[0]') AS DOUBLE))) AS timestamp,
       TRY_CAST(json_extract_string(c, '$[4]') AS DOUBLE) AS close
FROM c
"""

BACKFILL_COUNTS_SQL = f"""
WITH p AS ({_CANDLE_PAYLOADS_SQL})
SELECT id, range_start, range_end, count(*) AS fetches,
       count(*) FILTER (WHERE NOT usable) AS failed,
       count(*) FILTER (WHERE usable AND short) AS short,
       coalesce(sum(len(candles)) FILTER (WHERE usable AND NOT short), 0) AS candles
FROM p GROUP BY id, range_start, range_end
"""
