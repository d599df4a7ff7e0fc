"""Declared schemas of the raw input tables and the fixed column lists of derived tables.

Inputs are always read with these schemas so that columns bind by name and types never depend
on inference.
"""

from pyspark.sql import types as T

DAILY_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

INDEX_CLOSES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("close", T.DoubleType()),
])

WATCHLISTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

ACCOUNT_SNAPSHOTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("cash", T.StringType()),
    T.StructField("portfolio_value", T.StringType()),
    T.StructField("buying_power", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

POSITION_SNAPSHOTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("qty", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("avg_entry_price", T.StringType()),
    T.StructField("current_price", T.StringType()),
    T.StructField("market_value", T.StringType()),
    T.StructField("unrealized_pl", T.StringType()),
    T.StructField("unrealized_plpc", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("time_in_force", T.StringType()),
    T.StructField("qty", T.StringType()),
    T.StructField("filled_qty", T.StringType()),
    T.StructField("filled_avg_price", T.StringType()),
    T.StructField("limit_price", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

TRADE_PRINTS = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
    T.StructField("ts", T.TimestampType()),
])

SIGNAL_ENTRY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("signal", T.StringType()),
])

TRADE_ENTRY = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("signal", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
])

BOT_RUNS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("run_time", T.TimestampNTZType()),
    T.StructField("cash", T.StringType()),
    T.StructField("portfolio_value", T.StringType()),
    T.StructField("signals", T.ArrayType(SIGNAL_ENTRY)),
    T.StructField("trades", T.ArrayType(TRADE_ENTRY)),
])

TRANSFERS = T.StructType([
    T.StructField("transfer_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("qty", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("booked_at", T.TimestampType()),
])

RAW_TABLES = {
    "daily_bars": DAILY_BARS,
    "index_closes": INDEX_CLOSES,
    "watchlists": WATCHLISTS,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "position_snapshots": POSITION_SNAPSHOTS,
    "order_events": ORDER_EVENTS,
    "trade_prints": TRADE_PRINTS,
    "bot_runs": BOT_RUNS,
    "transfers": TRANSFERS,
}

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]

# The 26 model inputs, in the order the classifiers see them.
MODEL_INPUTS = [
    "return_cc", "return_oc", "overnight_gap", "upside", "downside",
    "price_vs_ma10", "price_vs_ma50", "ma_diff", "ma_10_slope", "ma_50_slope",
    "volatility_10", "volatility_50", "vol_ratio", "volatility_annual", "parkinson_vol",
    "vol_change", "intraday_range", "close_position", "rsi",
    "macd_norm", "macd_signal_norm", "macd_hist_norm",
    "volume_ratio", "volume_trend", "price_volume", "day_of_week",
]

# Feature table columns after the raw bar columns, in table order.
FEATURE_COLUMNS = [
    "return_cc", "return_oc", "overnight_gap", "upside", "downside",
    "ma_10", "ma_50", "price_vs_ma10", "price_vs_ma50", "ma_diff", "ma_10_slope", "ma_50_slope",
    "volatility_10", "volatility_50", "vol_ratio", "volatility_annual", "parkinson_vol",
    "vol_change", "intraday_range", "close_position", "rsi",
    "macd_norm", "macd_signal_norm", "macd_hist_norm",
    "volume_ma_10", "volume_ma_50", "volume_ratio", "volume_trend", "price_volume",
    "day_of_week",
]

LABEL = "target"

FEATURE_TABLE_COLUMNS = BAR_COLUMNS + FEATURE_COLUMNS + [LABEL]
LIVE_FEATURE_COLUMNS = BAR_COLUMNS + FEATURE_COLUMNS

_FEATURE_TYPES = {"symbol": T.StringType(), "date": T.DateType(), "volume": T.LongType(),
                  "day_of_week": T.IntegerType(), LABEL: T.IntegerType()}

FEATURE_TABLE = T.StructType([T.StructField(c, _FEATURE_TYPES.get(c, T.DoubleType()))
                              for c in FEATURE_TABLE_COLUMNS])
