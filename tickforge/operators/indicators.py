"""Technical indicators over per-symbol daily bar series.

Each function takes bars (symbol, date, open, high, low, close, volume, ...) and returns them
with its columns added. All windows are partitioned by symbol and ordered by date, and frames
count rows, so the whole feature set plans over one exchange and one sort of the bars.
Intermediate columns start with an underscore and are dropped by `drop_internal`.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.columns import ratio, rel, weekday
from tickforge.functions.windows import (
    block_length, rolling_mean, rolling_std, series, shift, with_blocks, with_ewm_means,
    with_row_index)

SQRT_252 = math.sqrt(252.0)
FOUR_LN_2 = 4.0 * math.log(2.0)


def _w(key="symbol"):
    return series((key,), "date")


def _with_prev(df: DataFrame) -> DataFrame:
    if "_prev" in df.columns:
        return df
    return df.withColumn("_prev", shift("close", 1, _w()))


def _with_return(df: DataFrame) -> DataFrame:
    df = _with_prev(df)
    if "return_cc" in df.columns:
        return df
    return df.withColumn("return_cc", rel("close", "_prev"))


def drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def price_return_features(bars: DataFrame) -> DataFrame:
    """Close-to-close return, open-to-close return, gaps from the previous close, range,
    close position inside the range, and the weekday (Monday 0)."""
    df = _with_return(bars)
    return (df
            .withColumn("return_oc", rel("close", "open"))
            .withColumn("overnight_gap", rel("open", "_prev"))
            .withColumn("upside", rel("high", "_prev"))
            .withColumn("downside", rel("low", "_prev"))
            .withColumn("intraday_range", ratio(F.col("high") - F.col("low"), "close"))
            .withColumn("close_position",
                        ratio(F.col("close") - F.col("low"), F.col("high") - F.col("low")))
            .withColumn("day_of_week", weekday("date").cast("int")))


def moving_average_features(bars: DataFrame) -> DataFrame:
    """10- and 50-row simple averages of close, the price's distance from them, their spread
    and their 5-row slopes."""
    w = _w()
    df = (bars
          .withColumn("ma_10", rolling_mean("close", 10, w))
          .withColumn("ma_50", rolling_mean("close", 50, w)))
    return (df
            .withColumn("price_vs_ma10", rel("close", "ma_10"))
            .withColumn("price_vs_ma50", rel("close", "ma_50"))
            .withColumn("ma_diff", rel("ma_10", "ma_50"))
            .withColumn("ma_10_slope", rel("ma_10", shift("ma_10", 5, w)))
            .withColumn("ma_50_slope", rel("ma_50", shift("ma_50", 5, w))))


def volatility_features(bars: DataFrame) -> DataFrame:
    """Rolling sample deviations of the daily return, their ratio, annualised deviation, the
    Parkinson range volatility (a mean of per-bar roots) and the 5-row change of deviation."""
    w = _w()
    df = _with_return(bars)
    df = (df
          .withColumn("volatility_10", rolling_std("return_cc", 10, w))
          .withColumn("volatility_50", rolling_std("return_cc", 50, w))
          .withColumn("_log_hl", F.log(ratio("high", "low"))))
    park = F.sqrt((F.col("_log_hl") * F.col("_log_hl")) / F.lit(FOUR_LN_2))
    return (df
            .withColumn("vol_ratio", ratio("volatility_10", "volatility_50"))
            .withColumn("volatility_annual", F.col("volatility_10") * F.lit(SQRT_252))
            .withColumn("_park", park)
            .withColumn("parkinson_vol", rolling_mean("_park", 10, w))
            .withColumn("vol_change", rel("volatility_10", shift("volatility_10", 5, w))))


def rsi_feature(bars: DataFrame, n: int = 14) -> DataFrame:
    """Relative strength index from n-row simple means of gains and losses.

    A missing change (the first row, or next to a missing close) counts as no movement.
    100 * G / (G + L) gives 100 for gains only and NULL when nothing moved.
    """
    w = _w()
    df = _with_prev(bars).withColumn(
        "_d", F.coalesce(F.col("close") - F.col("_prev"), F.lit(0.0)))
    df = (df
          .withColumn("_gain", F.greatest(F.col("_d"), F.lit(0.0)))
          .withColumn("_loss", F.greatest(-F.col("_d"), F.lit(0.0)))
          .withColumn("_g", rolling_mean("_gain", n, w))
          .withColumn("_l", rolling_mean("_loss", n, w)))
    return df.withColumn("rsi", F.lit(100.0) * ratio("_g", F.col("_g") + F.col("_l")))


EMA_SUMS = ["_ema_fast_num", "_ema_fast_den", "_ema_slow_num", "_ema_slow_den",
            "_macd_signal_num", "_macd_signal_den"]


def macd_features(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
                  seeded: bool = False) -> DataFrame:
    """Price-normalised MACD line, its signal line and histogram from weight-normalised
    exponential means over each symbol's rows.

    With `seeded`, the rows carry `_seed_<sum>` columns with the exponential sums at the row
    before the series starts, and the sums are kept for a later resume.
    """
    df = bars if "_i" in bars.columns else with_row_index(bars)
    length = block_length([fast, slow, signal])
    df = with_blocks(df, length)
    seeds = None
    if seeded:
        seeds = {o: ("_seed" + o + "_num", "_seed" + o + "_den")
                 for o in ("_ema_fast", "_ema_slow", "_macd_signal")}
    df = with_ewm_means(df, [("close", fast, "_ema_fast"), ("close", slow, "_ema_slow")],
                        length=length, seeds=seeds, keep_sums=seeded)
    df = df.withColumn("_macd", F.col("_ema_fast") - F.col("_ema_slow"))
    df = with_ewm_means(df, [("_macd", signal, "_macd_signal")], length=length, seeds=seeds,
                        keep_sums=seeded).drop("_ewm_blk", "_ewm_pos")
    return (df
            .withColumn("macd_norm", ratio("_macd", "close"))
            .withColumn("macd_signal_norm", ratio("_macd_signal", "close"))
            .withColumn("macd_hist_norm",
                        ratio(F.col("_macd") - F.col("_macd_signal"), "close")))


def volume_features(bars: DataFrame) -> DataFrame:
    """10- and 50-row volume averages, relative volume, volume trend and the product of the
    daily return with relative volume."""
    w = _w()
    df = _with_return(bars)
    df = (df
          .withColumn("volume_ma_10", rolling_mean("volume", 10, w))
          .withColumn("volume_ma_50", rolling_mean("volume", 50, w)))
    return (df
            .withColumn("volume_ratio", ratio("volume", "volume_ma_10"))
            .withColumn("volume_trend", ratio("volume_ma_10", "volume_ma_50"))
            .withColumn("price_volume", F.col("return_cc") * F.col("volume_ratio")))


def next_day_label(bars: DataFrame, threshold: float = 0.002) -> DataFrame:
    """target = 1 when the next row's close-to-close return is strictly above the threshold.

    The last row of a symbol, with no next row, is labelled 0.
    """
    w = _w()
    df = bars.withColumn("next_return", rel(shift("close", -1, w), "close"))
    return df.withColumn(
        "target", F.coalesce((F.col("next_return") > F.lit(threshold)).cast("int"), F.lit(0)))


def all_features(bars: DataFrame, label: bool = True, seeded: bool = False) -> DataFrame:
    """Every indicator of the feature table, optionally with the next-day label."""
    df = with_row_index(bars)
    df = (df.transform(price_return_features)
          .transform(moving_average_features)
          .transform(volatility_features)
          .transform(rsi_feature)
          .transform(volume_features))
    if label:
        df = df.transform(next_day_label)
    # Last, so the exponential means' (block, date) ordering is the final sort of the plan.
    return df.transform(lambda d: macd_features(d, seeded=seeded))
