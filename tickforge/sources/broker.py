"""Broker state arriving as snapshot and event tables, reduced to current typed state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.columns import nan_to_null, to_double, to_long

CLOSED_STATUSES = ["filled", "canceled", "expired", "rejected"]


def current_accounts(snapshots: DataFrame) -> DataFrame:
    """The latest read of every account, with amounts parsed to doubles."""
    latest = snapshots.groupBy("account_id").agg(
        F.max_by(F.struct("status", "currency", "cash", "portfolio_value", "buying_power",
                          "fetched_at"), "fetched_at").alias("s"),
        F.count_distinct("fetched_at").alias("reads"))
    return latest.select(
        "account_id", "s.status", "s.currency",
        _amount("s", "cash"),
        _amount("s", "portfolio_value"), _amount("s", "buying_power"),
        "s.fetched_at", "reads")


def _amount(struct_name: str, field: str):
    return F.expr(f"try_cast(trim({struct_name}.{field}) AS DOUBLE)").alias(field)


def current_account_reads(snapshots: DataFrame) -> DataFrame:
    """The raw strings of every account's latest read."""
    return snapshots.groupBy("account_id").agg(
        F.max_by(F.struct("cash", "portfolio_value"), "fetched_at").alias("s")).select(
        "account_id", "s.cash", "s.portfolio_value")


def current_position_rows(snapshots: DataFrame) -> DataFrame:
    """Raw rows of each account's latest position read; repeated rows count once."""
    latest = snapshots.groupBy("account_id").agg(F.max("fetched_at").alias("fetched_at"))
    return snapshots.join(latest, ["account_id", "fetched_at"], "left_semi").dropDuplicates(
        ["account_id", "symbol"])


def current_positions(snapshots: DataFrame) -> DataFrame:
    """Positions of each account's latest position read, typed; repeated rows count once."""
    return current_position_rows(snapshots).select(
        "account_id", "symbol", to_long("qty").alias("qty"),
        to_double("avg_entry_price").alias("entry_price"),
        to_double("current_price").alias("current_price"),
        to_double("unrealized_pl").alias("pnl"),
        to_double("unrealized_plpc").alias("pnl_pct"), "fetched_at")


def order_states(events: DataFrame) -> DataFrame:
    """Fold order update events into the current state of every order.

    The state is the event with the latest updated_at, then received_at, then the greatest
    status. It is an order-independent maximum, so any batching or arrival order gives the same
    result. The events are dealt out by order first: repeats are few, so aggregating where the events
    were read would only sort whole input files in memory.
    """
    rank = F.struct("updated_at", "received_at", "status", "account_id", "symbol", "side",
                    "order_type", "time_in_force", "qty", "filled_qty", "filled_avg_price",
                    "limit_price", "submitted_at")
    merged = events.repartition("order_id").groupBy("order_id").agg(
        F.max(rank).alias("s"),
        F.count_distinct(F.struct("status", "updated_at", "received_at")).alias("event_count"))
    return merged.select(
        "order_id", "s.account_id", "s.symbol", "s.side", "s.order_type", "s.time_in_force",
        F.expr("try_cast(trim(s.qty) AS DOUBLE)").alias("qty"),
        F.expr("try_cast(trim(s.filled_qty) AS DOUBLE)").alias("filled_qty"),
        F.expr("try_cast(trim(s.filled_avg_price) AS DOUBLE)").alias("filled_avg_price"),
        "s.status", "s.submitted_at", "s.updated_at",
        (~F.col("s.status").isin(CLOSED_STATUSES)).alias("is_open"),
        "event_count", F.col("s.qty").alias("qty_text"))


ORDER_STATE_COLUMNS = [
    "order_id", "account_id", "symbol", "side", "order_type", "time_in_force", "qty",
    "filled_qty", "filled_avg_price", "status", "submitted_at", "updated_at", "is_open",
    "event_count"]


def latest_quotes(prints: DataFrame) -> DataFrame:
    """Last valid trade price per symbol: latest ts, ties to the greatest trade_id.

    A maximum is mergeable, so a symbol with a large share of prints reduces map-side to one
    row per task before the shuffle.
    """
    valid = prints.withColumn("price", nan_to_null("price")).filter(F.col("price") > 0)
    last = valid.groupBy("symbol").agg(F.max(F.struct("ts", "trade_id", "price")).alias("q"))
    return last.select("symbol", "q.price", "q.ts", "q.trade_id")
