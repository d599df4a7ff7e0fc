"""Bar ingest and feature jobs over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge import schemas

from tickforge.operators import dataset, indicators
from tickforge.plans.common import AS_OF, clean, dataset_key, table
from tickforge.session import scratch_path
from tickforge.sources import bars as bar_source


def ingest_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Reduce the raw feed to clean current bars, store them by symbol with a quarantine table.

    The clean table is written once and read back, so later steps start from stored data
    rather than re-running the reduction.
    """
    raw = table(spark, root, "daily_bars")
    cur = bar_source.current_versions(bar_source.normalize_bars(raw)).withColumn(
        "reason", bar_source.quarantine_reason())
    out = scratch_path(spark, "bars", dataset_key(root))
    cur.write.mode("overwrite").partitionBy("reason").parquet(out + "/versions")
    versions = spark.read.parquet(out + "/versions")
    bar_source.write_quarantine(versions.filter(F.col("reason").isNotNull()),
                                out + "/quarantine")
    bar_source.write_clean_bars(versions.filter(F.col("reason").isNull()).drop("reason"),
                                out + "/clean")
    return bar_source.read_clean_bars(spark, out + "/clean")


def _per_bar(spark, root, fn, cols) -> DataFrame:
    df = fn(clean(spark, root).select(*schemas.BAR_COLUMNS))
    return df.select("symbol", "date", *cols)


def price_return_features(spark: SparkSession, root: str) -> DataFrame:
    return _per_bar(spark, root, indicators.price_return_features, [
        "return_cc", "return_oc", "overnight_gap", "upside", "downside", "intraday_range",
        "close_position", "day_of_week"])


def moving_average_features(spark: SparkSession, root: str) -> DataFrame:
    return _per_bar(spark, root, indicators.moving_average_features, [
        "ma_10", "ma_50", "price_vs_ma10", "price_vs_ma50", "ma_diff", "ma_10_slope",
        "ma_50_slope"])


def volatility_features(spark: SparkSession, root: str) -> DataFrame:
    return _per_bar(spark, root, indicators.volatility_features, [
        "volatility_10", "volatility_50", "vol_ratio", "volatility_annual", "parkinson_vol",
        "vol_change"])


def rsi_feature(spark: SparkSession, root: str) -> DataFrame:
    return _per_bar(spark, root, indicators.rsi_feature, ["rsi"])


def macd_features(spark: SparkSession, root: str) -> DataFrame:
    return _per_bar(spark, root, indicators.macd_features,
                    ["macd_norm", "macd_signal_norm", "macd_hist_norm"])


def volume_features(spark: SparkSession, root: str) -> DataFrame:
    return _per_bar(spark, root, indicators.volume_features, [
        "volume_ma_10", "volume_ma_50", "volume_ratio", "volume_trend", "price_volume"])


def next_day_label(spark: SparkSession, root: str) -> DataFrame:
    return _per_bar(spark, root, indicators.next_day_label, ["next_return", "target"])


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return dataset.feature_rows(clean(spark, root))


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The labelled feature table, written partitioned by symbol with its diagnostics.

    Pre-drop rows are stored once; the null profile, the cleanup counts and the final table
    are all derived from that stored copy.
    """
    out = scratch_path(spark, "features", dataset_key(root))
    write_feature_table(spark, clean(spark, root), out)
    return read_feature_table(spark, out + "/table")


def write_feature_table(spark: SparkSession, clean_bars: DataFrame, out: str) -> str:
    rows_path = out + "/rows"
    dataset.feature_rows(clean_bars).write.mode("overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    dataset.row_profile(rows).write.mode("overwrite").parquet(out + "/profile")
    profile = spark.read.parquet(out + "/profile")
    dataset.null_profile_of(profile).write.mode("overwrite").parquet(out + "/null_profile")
    dataset.cleanup_counts_of(profile).write.mode("overwrite").parquet(out + "/cleanup_counts")
    (bar_source.by_symbol(dataset.drop_incomplete(rows)).write.mode("overwrite").partitionBy("symbol")
     .parquet(out + "/table"))
    return out + "/table"


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FEATURE_TABLE).parquet(path).select(*schemas.FEATURE_TABLE_COLUMNS)


def feature_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return dataset.null_profile(feature_rows(spark, root))


def cleanup_counts(spark: SparkSession, root: str) -> DataFrame:
    return dataset.cleanup_counts(feature_rows(spark, root))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    return dataset.feature_table(clean(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return dataset.time_split(feature_table(spark, root)).select(
        "symbol", "date", "row_number", "split")


def indicator_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest bar per symbol on which return, both averages, both deviations and RSI exist."""
    cols = ["return_cc", "ma_10", "ma_50", "volatility_10", "volatility_50", "rsi"]
    df = (clean(spark, root).select(*schemas.BAR_COLUMNS)
          .transform(indicators.moving_average_features)
          .transform(indicators.volatility_features)
          .transform(indicators.rsi_feature)
          .select("symbol", "date", "close", *cols))
    return dataset.latest_row(df.filter(dataset.complete(cols)))


def live_features(spark: SparkSession, root: str, as_of: str = AS_OF,
                  days: int = 120) -> DataFrame:
    """Scoring features recomputed from the trailing slice alone, without a label."""
    sliced = dataset.lookback(clean(spark, root), as_of, days)
    return dataset.feature_table(sliced, label=False)


def latest_scoreable_bar(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    bars = clean(spark, root).filter(F.col("date") <= F.to_date(F.lit(as_of)))
    last = bars.groupBy("symbol").agg(F.max("date").alias("last_bar_date"))
    scored = live_features(spark, root, as_of).groupBy("symbol").agg(
        F.max("date").alias("scored_date"))
    out = last.join(scored, "symbol", "left")
    return out.select("symbol", "last_bar_date", "scored_date",
                      (F.col("scored_date").isNull() |
                       (F.col("scored_date") < F.col("last_bar_date"))).alias("stale"))


def macd_restart_gap(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """How far MACD moves when the exponential means restart on the scoring slice."""
    live = dataset.latest_row(live_features(spark, root, as_of).select(
        "symbol", "date", "macd_norm"))
    full = macd_features(spark, root).select("symbol", "date",
                                             F.col("macd_norm").alias("full_macd_norm"))
    out = live.join(full, ["symbol", "date"], "left")
    return out.select("symbol", "date", F.col("macd_norm").alias("live_macd_norm"),
                      "full_macd_norm",
                      (F.col("macd_norm") - F.col("full_macd_norm")).alias("gap"))




def liquid_universe(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k symbols with the highest traded value (close times volume) of each month."""
    bars = clean(spark, root).filter(F.col("close").isNotNull() & (F.col("volume") > 0))
    value = bars.groupBy(F.trunc("date", "month").alias("month"), "symbol").agg(
        F.sum(F.col("close") * F.col("volume")).alias("traded_value"))
    order = Window.partitionBy("month").orderBy(F.col("traded_value").desc(), "symbol")
    ranked = value.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("month", "rank", "symbol", "traded_value")


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    from tickforge.operators.quality import bar_quality_report as report
    return report(table(spark, root, "daily_bars"))


def late_bar_corrections(spark: SparkSession, root: str) -> DataFrame:
    from tickforge.operators.quality import late_bar_corrections as audit
    return audit(table(spark, root, "daily_bars"))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from tickforge.operators.sketches import return_quantiles
    return return_quantiles(price_return_features(spark, root))


def watchlist_coverage(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    from tickforge.operators.reports import watchlist_coverage as coverage
    from tickforge.sources.broker import latest_quotes
    return coverage(table(spark, root, "watchlists"), clean(spark, root),
                    live_features(spark, root, as_of), latest_quotes(
                        table(spark, root, "trade_prints")))


# Reference SQL (DuckDB, with the raw tables registered as views under their names) stating
# what the bar and feature queries return; tests compare the queries with it.
CLEAN_BARS_SQL = """
WITH norm AS (
  SELECT symbol, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, received_at
  FROM daily_bars),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY received_at DESC,
           close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
           high DESC NULLS LAST, low DESC NULLS LAST) AS rn
  FROM norm),
clean AS (
  SELECT symbol, date, open, high, low, close, volume, received_at FROM ranked
  WHERE rn = 1 AND isodow(date) <= 5
    AND NOT coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, false)
    AND NOT coalesce(high < low, false))
"""

INGEST_DAILY_BARS_SQL = CLEAN_BARS_SQL + "SELECT * FROM clean"

PRICE_RETURN_FEATURES_SQL = CLEAN_BARS_SQL + """
SELECT symbol, date,
       (close - prev) / nullif(prev, 0) AS return_cc,
       (close - open) / nullif(open, 0) AS return_oc,
       (open - prev) / nullif(prev, 0) AS overnight_gap,
       (high - prev) / nullif(prev, 0) AS upside,
       (low - prev) / nullif(prev, 0) AS downside,
       (high - low) / nullif(close, 0) AS intraday_range,
       (close - low) / nullif(high - low, 0) AS close_position,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM clean) t
"""

MOVING_AVERAGE_FEATURES_SQL = CLEAN_BARS_SQL + """,
ma AS (
  SELECT symbol, date, close,
         CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS ma_10,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma_50
  FROM clean
  WINDOW w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)),
lagged AS (
  SELECT *, lag(ma_10, 5) OVER (PARTITION BY symbol ORDER BY date) AS ma_10_5,
            lag(ma_50, 5) OVER (PARTITION BY symbol ORDER BY date) AS ma_50_5
  FROM ma)
SELECT symbol, date, ma_10, ma_50,
       (close - ma_10) / nullif(ma_10, 0) AS price_vs_ma10,
       (close - ma_50) / nullif(ma_50, 0) AS price_vs_ma50,
       (ma_10 - ma_50) / nullif(ma_50, 0) AS ma_diff,
       (ma_10 - ma_10_5) / nullif(ma_10_5, 0) AS ma_10_slope,
       (ma_50 - ma_50_5) / nullif(ma_50_5, 0) AS ma_50_slope
FROM lagged
"""

RSI_FEATURE_SQL = CLEAN_BARS_SQL + """,
d AS (
  SELECT symbol, date,
         coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS d
  FROM clean),
gl AS (
  SELECT symbol, date,
         CASE WHEN count(*) OVER w = 14 THEN avg(greatest(d, 0)) OVER w END AS g,
         CASE WHEN count(*) OVER w = 14 THEN avg(greatest(-d, 0)) OVER w END AS l
  FROM d
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, date, 100 * (g / nullif(g + l, 0)) AS rsi FROM gl
"""

VOLUME_FEATURES_SQL = CLEAN_BARS_SQL + """,
v AS (
  SELECT symbol, date, volume,
         (close - lag(close) OVER (PARTITION BY symbol ORDER BY date))
           / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS return_cc,
         CASE WHEN count(volume) OVER w10 = 10 THEN avg(volume) OVER w10 END AS volume_ma_10,
         CASE WHEN count(volume) OVER w50 = 50 THEN avg(volume) OVER w50 END AS volume_ma_50
  FROM clean
  WINDOW w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT symbol, date, volume_ma_10, volume_ma_50,
       volume / nullif(volume_ma_10, 0) AS volume_ratio,
       volume_ma_10 / nullif(volume_ma_50, 0) AS volume_trend,
       return_cc * (volume / nullif(volume_ma_10, 0)) AS price_volume
FROM v
"""

NEXT_DAY_LABEL_SQL = CLEAN_BARS_SQL + """
SELECT symbol, date, next_return,
       coalesce(CAST(next_return > 0.002 AS INTEGER), 0) AS target
FROM (SELECT symbol, date,
             (lead(close) OVER (PARTITION BY symbol ORDER BY date) - close)
               / nullif(close, 0) AS next_return
      FROM clean) t
"""

INDICATOR_SNAPSHOT_SQL = CLEAN_BARS_SQL + """,
r AS (
  SELECT symbol, date, close,
         (close - lag(close) OVER (PARTITION BY symbol ORDER BY date))
           / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS return_cc,
         coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS d,
         CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS ma_10,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma_50
  FROM clean
  WINDOW w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)),
s AS (
  SELECT symbol, date, close, return_cc, ma_10, ma_50,
         CASE WHEN count(return_cc) OVER w10 = 10 THEN stddev_samp(return_cc) OVER w10 END
           AS volatility_10,
         CASE WHEN count(return_cc) OVER w50 = 50 THEN stddev_samp(return_cc) OVER w50 END
           AS volatility_50,
         CASE WHEN count(*) OVER w14 = 14 THEN avg(greatest(d, 0)) OVER w14 END AS g,
         CASE WHEN count(*) OVER w14 = 14 THEN avg(greatest(-d, 0)) OVER w14 END AS l
  FROM r
  WINDOW w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
ok AS (
  SELECT symbol, date, close, return_cc, ma_10, ma_50, volatility_10, volatility_50,
         100 * (g / nullif(g + l, 0)) AS rsi
  FROM s)
SELECT symbol, date, close, return_cc, ma_10, ma_50, volatility_10, volatility_50, rsi
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM ok
      WHERE return_cc IS NOT NULL AND ma_10 IS NOT NULL AND ma_50 IS NOT NULL
        AND volatility_10 IS NOT NULL AND volatility_50 IS NOT NULL AND rsi IS NOT NULL) t
WHERE rn = 1
"""

VOLATILITY_FEATURES_SQL = CLEAN_BARS_SQL + """,
r AS (
  SELECT symbol, date, high, low,
         (close - lag(close) OVER (PARTITION BY symbol ORDER BY date))
           / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS return_cc,
         sqrt((ln(high / nullif(low, 0)) * ln(high / nullif(low, 0))) / (4 * ln(2))) AS park
  FROM clean),
v AS (
  SELECT symbol, date,
         CASE WHEN count(return_cc) OVER w10 = 10 THEN stddev_samp(return_cc) OVER w10 END
           AS volatility_10,
         CASE WHEN count(return_cc) OVER w50 = 50 THEN stddev_samp(return_cc) OVER w50 END
           AS volatility_50,
         CASE WHEN count(park) OVER w10 = 10 THEN avg(park) OVER w10 END AS parkinson_vol
  FROM r
  WINDOW w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT symbol, date, volatility_10, volatility_50,
       volatility_10 / nullif(volatility_50, 0) AS vol_ratio,
       volatility_10 * sqrt(252) AS volatility_annual, parkinson_vol,
       (volatility_10 - lag(volatility_10, 5) OVER (PARTITION BY symbol ORDER BY date))
         / nullif(lag(volatility_10, 5) OVER (PARTITION BY symbol ORDER BY date), 0)
         AS vol_change
FROM v
"""

NORMALIZED_FEED_SQL = """
WITH norm AS (
  SELECT symbol, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, received_at
  FROM daily_bars)
"""

LATE_BAR_CORRECTIONS_SQL = NORMALIZED_FEED_SQL + """,
keys AS (
  SELECT symbol, date,
         count(DISTINCT (open, high, low, close, volume)) AS versions,
         min(received_at) AS first_received_at, max(received_at) AS final_received_at
  FROM norm GROUP BY symbol, date),
firsts AS (
  SELECT symbol, date, close AS first_close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
                                 ORDER BY received_at, close NULLS LAST) AS rn FROM norm) t
  WHERE rn = 1),
finals AS (
  SELECT symbol, date, close AS final_close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY received_at DESC,
             close DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM norm) t
  WHERE rn = 1)
SELECT k.symbol, k.date, versions, first_received_at, final_received_at, first_close,
       final_close, 100 * ((final_close - first_close) / nullif(first_close, 0))
         AS close_change_pct
FROM keys k JOIN firsts f ON k.symbol = f.symbol AND k.date = f.date
JOIN finals l ON k.symbol = l.symbol AND k.date = l.date
WHERE versions >= 2
"""

BAR_QUALITY_REPORT_SQL = CLEAN_BARS_SQL + """,
cur AS (SELECT * FROM ranked WHERE rn = 1),
quarantined AS (
  SELECT symbol, count(*) AS quarantined_keys FROM cur
  WHERE isodow(date) > 5 OR coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, false)
     OR coalesce(high < low, false)
  GROUP BY symbol),
distinct_rows AS (SELECT symbol, count(*) AS n FROM (SELECT DISTINCT * FROM norm) t
                  GROUP BY symbol),
revised AS (
  SELECT symbol, count(*) FILTER (WHERE versions >= 2) AS revised_keys, count(*) AS keys
  FROM (SELECT symbol, date, count(DISTINCT (open, high, low, close, volume)) AS versions
        FROM norm GROUP BY symbol, date) t
  GROUP BY symbol),
raw AS (
  SELECT symbol, count(*) AS raw_rows,
         count(*) FILTER (WHERE CAST(received_at AT TIME ZONE 'UTC' AS DATE) > date)
           AS late_rows,
         count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL)
           AS null_price_rows,
         count(*) FILTER (WHERE isodow(date) > 5) AS weekend_rows
  FROM norm GROUP BY symbol)
SELECT raw.symbol, raw_rows, raw_rows - d.n AS repeated_rows, keys, revised_keys, late_rows,
       null_price_rows, weekend_rows, coalesce(q.quarantined_keys, 0) AS quarantined_keys
FROM raw JOIN distinct_rows d ON raw.symbol = d.symbol
JOIN revised v ON raw.symbol = v.symbol
LEFT JOIN quarantined q ON raw.symbol = q.symbol
"""


def _ewm_sql(values: str, span: int) -> str:
    """Weight-normalised exponential mean of a window list, newest value last."""
    r = f"(1 - CAST(2 AS DOUBLE) / {span + 1})"
    num = (f"list_sum(list_transform({values}, lambda v, k: CASE WHEN v IS NULL THEN 0 "
           f"ELSE v * pow({r}, len({values}) - k) END))")
    den = (f"list_sum(list_transform({values}, lambda v, k: CASE WHEN v IS NULL THEN 0 "
           f"ELSE pow({r}, len({values}) - k) END))")
    return f"({num} / nullif({den}, 0))"


# 600 rows: the slowest weight, span 26, has decayed below e^-46 beyond them.
MACD_FEATURES_SQL = CLEAN_BARS_SQL + f""",
c AS (
  SELECT symbol, date, close,
         list(close) OVER (PARTITION BY symbol ORDER BY date
                           ROWS BETWEEN 599 PRECEDING AND CURRENT ROW) AS xs
  FROM clean),
e AS (SELECT symbol, date, close, {_ewm_sql("xs", 12)} - {_ewm_sql("xs", 26)} AS macd FROM c),
s AS (
  SELECT symbol, date, close, macd,
         list(macd) OVER (PARTITION BY symbol ORDER BY date
                          ROWS BETWEEN 599 PRECEDING AND CURRENT ROW) AS ms
  FROM e),
g AS (SELECT symbol, date, close, macd, {_ewm_sql("ms", 9)} AS signal FROM s)
SELECT symbol, date, macd / nullif(close, 0) AS macd_norm,
       signal / nullif(close, 0) AS macd_signal_norm,
       (macd - signal) / nullif(close, 0) AS macd_hist_norm
FROM g
"""

FEATURE_ROWS_SQL = f"""
SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume,
       p.return_cc, p.return_oc, p.overnight_gap, p.upside, p.downside,
       m.ma_10, m.ma_50, m.price_vs_ma10, m.price_vs_ma50, m.ma_diff, m.ma_10_slope,
       m.ma_50_slope, v.volatility_10, v.volatility_50, v.vol_ratio, v.volatility_annual,
       v.parkinson_vol, v.vol_change, p.intraday_range, p.close_position, r.rsi,
       x.macd_norm, x.macd_signal_norm, x.macd_hist_norm, u.volume_ma_10, u.volume_ma_50,
       u.volume_ratio, u.volume_trend, u.price_volume, p.day_of_week, l.target
FROM ({INGEST_DAILY_BARS_SQL}) b
JOIN ({PRICE_RETURN_FEATURES_SQL}) p USING (symbol, date)
JOIN ({MOVING_AVERAGE_FEATURES_SQL}) m USING (symbol, date)
JOIN ({VOLATILITY_FEATURES_SQL}) v USING (symbol, date)
JOIN ({RSI_FEATURE_SQL}) r USING (symbol, date)
JOIN ({MACD_FEATURES_SQL}) x USING (symbol, date)
JOIN ({VOLUME_FEATURES_SQL}) u USING (symbol, date)
JOIN ({NEXT_DAY_LABEL_SQL}) l USING (symbol, date)
"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in schemas.FEATURE_TABLE_COLUMNS)

BUILD_FEATURE_TABLE_SQL = f"SELECT * FROM ({FEATURE_ROWS_SQL}) f WHERE {_COMPLETE}"

CLEANUP_COUNTS_SQL = f"""
SELECT symbol, count(*) AS rows_before, count(*) FILTER (WHERE {_COMPLETE}) AS rows_after,
       count(*) - count(*) FILTER (WHERE {_COMPLETE}) AS dropped
FROM ({FEATURE_ROWS_SQL}) f GROUP BY symbol
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT symbol, date, CAST(rn AS INTEGER) AS row_number,
       CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM (SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
             count(*) OVER (PARTITION BY symbol) AS n
      FROM ({BUILD_FEATURE_TABLE_SQL}) t) s
"""

_PROFILED = [c for c in schemas.FEATURE_TABLE_COLUMNS if c not in ("symbol", "date")]

FEATURE_NULL_PROFILE_SQL = f"""
SELECT symbol, feature_column, nulls FROM (
  UNPIVOT (SELECT symbol, {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
                                      for c in _PROFILED)}
           FROM ({FEATURE_ROWS_SQL}) f GROUP BY symbol)
  ON {", ".join(_PROFILED)} INTO NAME feature_column VALUE nulls) u
WHERE nulls > 0
"""

_CLEAN_END = "    AND NOT coalesce(high < low, false))"
_LIVE_ROWS_SQL = FEATURE_ROWS_SQL.replace(
    _CLEAN_END, "    AND NOT coalesce(high < low, false)\n"
                "    AND date > DATE '2026-12-31' - INTERVAL 120 DAY"
                " AND date <= DATE '2026-12-31')")
_LIVE_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in schemas.LIVE_FEATURE_COLUMNS)

LIVE_FEATURES_SQL = (f"SELECT {', '.join(schemas.LIVE_FEATURE_COLUMNS)} "
                     f"FROM ({_LIVE_ROWS_SQL}) f WHERE {_LIVE_COMPLETE}")

LATEST_SCOREABLE_BAR_SQL = f"""
WITH last AS (SELECT symbol, max(date) AS last_bar_date FROM ({INGEST_DAILY_BARS_SQL}) b
              WHERE date <= DATE '2026-12-31' GROUP BY symbol),
scored AS (SELECT symbol, max(date) AS scored_date FROM ({LIVE_FEATURES_SQL}) l
           GROUP BY symbol)
SELECT last.symbol, last_bar_date, scored_date,
       scored_date IS NULL OR scored_date < last_bar_date AS stale
FROM last LEFT JOIN scored ON last.symbol = scored.symbol
"""

MACD_RESTART_GAP_SQL = f"""
WITH live AS (
  SELECT symbol, date, macd_norm FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
    FROM ({LIVE_FEATURES_SQL}) l) t
  WHERE rn = 1),
history AS ({MACD_FEATURES_SQL})
SELECT live.symbol, live.date, live.macd_norm AS live_macd_norm,
       history.macd_norm AS full_macd_norm, live.macd_norm - history.macd_norm AS gap
FROM live LEFT JOIN history ON live.symbol = history.symbol AND live.date = history.date
"""


def _watchlist_coverage_sql():
    from tickforge.plans.broker import LATEST_QUOTES_SQL
    return f"""
WITH w AS (SELECT account_id, symbol, count(*) > 1 AS duplicate_entry FROM watchlists
           GROUP BY account_id, symbol),
b AS (SELECT symbol, max(date) AS last_bar_date FROM ({INGEST_DAILY_BARS_SQL}) c
      GROUP BY symbol),
l AS (SELECT DISTINCT symbol FROM ({LIVE_FEATURES_SQL}) f),
q AS (SELECT DISTINCT symbol FROM ({LATEST_QUOTES_SQL}) p)
SELECT w.account_id, w.symbol, b.last_bar_date IS NOT NULL AS has_bars,
       l.symbol IS NOT NULL AS scoreable, q.symbol IS NOT NULL AS has_quote, b.last_bar_date,
       w.duplicate_entry
FROM w LEFT JOIN b ON w.symbol = b.symbol LEFT JOIN l ON w.symbol = l.symbol
LEFT JOIN q ON w.symbol = q.symbol
"""


WATCHLIST_COVERAGE_SQL = _watchlist_coverage_sql()
