"""Books kept from fills and transfers: realised profit, implied positions and implied cash.

The broker's own figures are snapshots; these operators rebuild them from the order feed, so that
a fill the feed missed shows as a difference.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.columns import to_double
from tickforge.sources.broker import current_position_rows, order_states

STARTING_CASH = 100_000.0
SHARES = "decimal(28,9)"
# An account's events are dealt over so many join keys, so one busy account is no single task.
SPREAD = 16


def realized_profit(states: DataFrame) -> DataFrame:
    """One row per purchase and sale that share closed shares, matched first in, first out.

    The shares ever bought form a line, on which each purchase covers a stretch and each sale closes
    the next one. A sale closes no more than the account holds at that time; the rest of it came from
    elsewhere and leaves later purchases alone. Cutting the line at every end of a purchase or a sale
    gives the pairs without comparing orders with each other.
    """
    fills = states.filter((F.col("filled_qty") > 0) & F.col("filled_avg_price").isNotNull()
                          & F.col("side").isin("buy", "sell"))
    book = Window.partitionBy("account_id", "symbol")
    so_far = book.orderBy("updated_at", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    bought = F.when(F.col("side") == "buy", F.col("_qty")).otherwise(F.lit(0).cast(SHARES))
    fills = fills.withColumn("_qty", F.col("filled_qty").cast(SHARES))
    fills = fills.withColumns({
        "_bought": F.sum(bought).over(so_far).cast(SHARES),
        "_net": F.sum(bought * 2 - F.col("_qty")).over(so_far).cast(SHARES)})
    # Sales without shares to close push the running net below its former low.
    uncovered = F.least(F.min("_net").over(so_far), F.lit(0).cast(SHARES))
    fills = fills.withColumn("_closed", F.col("_bought") - F.col("_net") + uncovered)

    order = F.struct("order_id", "filled_avg_price", "updated_at")
    is_buy = F.col("side") == "buy"
    ends = fills.groupBy("account_id", "symbol",
                         F.when(is_buy, F.col("_bought")).otherwise(F.col("_closed")).alias("_end")).agg(
        F.min(F.when(is_buy, order)).alias("_buy"),
        # Of sales that end at one place, only the first closed anything.
        F.min_by(F.when(~is_buy, order), F.when(~is_buy, F.struct("updated_at", "order_id"))).alias("_sell"))
    later = book.orderBy(F.desc("_end")).rowsBetween(Window.unboundedPreceding, 0)
    start = F.coalesce(F.lead("_end").over(book.orderBy(F.desc("_end"))), F.lit(0).cast(SHARES))
    cut = ends.select(
        "account_id", "symbol", (F.col("_end") - start).cast("double").alias("qty"),
        F.last("_buy", ignorenulls=True).over(later).alias("b"),
        F.last("_sell", ignorenulls=True).over(later).alias("s"))
    held = F.unix_micros("s.updated_at") - F.unix_micros("b.updated_at")
    return cut.filter("qty > 0 AND b IS NOT NULL AND s IS NOT NULL").select(
        "account_id", "symbol", F.col("b.order_id").alias("buy_order_id"),
        F.col("s.order_id").alias("sell_order_id"), "qty",
        F.col("b.filled_avg_price").alias("buy_price"), F.col("s.filled_avg_price").alias("sell_price"),
        (F.col("qty") * (F.col("s.filled_avg_price") - F.col("b.filled_avg_price"))).alias("profit"),
        F.floor(held / 1_000_000).cast("long").alias("held_seconds"))


def up_to_read(rows: DataFrame, reads: DataFrame, at: str, spread_by: str) -> DataFrame:
    """Rows of accounts in `reads`, dated by column `at` no later than the account's `read_at`."""
    part = F.pmod(F.xxhash64(spread_by), F.lit(SPREAD))
    every = F.explode(F.array(*[F.lit(i).cast("long") for i in range(SPREAD)]))
    reads = reads.select("account_id", "read_at", every.alias("_part"))
    return rows.withColumn("_part", part).join(reads, ["account_id", "_part"]).filter(
        F.col(at) <= F.col("read_at")).drop("_part", "read_at")


def distinct_transfers(transfers: DataFrame) -> DataFrame:
    """Each transfer once. Dealt out first, so that no task sorts all that it has read."""
    return transfers.repartition("transfer_id").dropDuplicates(["transfer_id"])


def position_reads(positions: DataFrame, accounts: DataFrame) -> DataFrame:
    """When each account's positions were last read; without any, when the account itself was."""
    seen = positions.select("account_id", "fetched_at", F.lit(1).alias("_with")).unionByName(
        accounts.select("account_id", "fetched_at", F.lit(0).alias("_with")))
    last = seen.groupBy("account_id").agg(F.max(F.struct("_with", "fetched_at")).alias("_r"))
    return last.select("account_id", F.col("_r.fetched_at").alias("read_at"))


def _or_zero(column) -> F.Column:
    return F.coalesce(column, F.lit(0.0))


def position_reconciliation(events: DataFrame, positions: DataFrame, accounts: DataFrame,
                            transfers: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Positions as the broker read them beside those implied by fills and share transfers.

    Each account is compared as of its own read. `difference` is what the feed doesn't explain.
    """
    reads = position_reads(positions, accounts)
    orders = order_states(up_to_read(events, reads, "updated_at", "order_id"))
    sign = F.when(F.col("side") == "buy", 1).when(F.col("side") == "sell", -1).otherwise(0)
    moves = up_to_read(distinct_transfers(transfers), reads, "booked_at", "transfer_id")
    nothing = F.lit(0.0)
    rows = (current_position_rows(positions).select(
                "account_id", "symbol", _or_zero(to_double("qty")).alias("held"), nothing.alias("implied"))
            .unionByName(orders.select("account_id", "symbol", nothing.alias("held"),
                                       (_or_zero(F.col("filled_qty")) * sign).alias("implied")))
            .unionByName(moves.filter("symbol IS NOT NULL AND qty IS NOT NULL").select(
                "account_id", "symbol", nothing.alias("held"), _or_zero(to_double("qty")).alias("implied"))))
    out = rows.groupBy("account_id", "symbol").agg(F.sum("held").alias("held_qty"),
                                                   F.sum("implied").alias("implied_qty"))
    gap = F.col("held_qty") - F.col("implied_qty")
    out = out.withColumn("difference", F.when(F.abs(gap) < tolerance, 0.0).otherwise(gap))
    return out.withColumn("matched", F.col("difference") == 0)


def cash_ledger(events: DataFrame, accounts: DataFrame, transfers: DataFrame,
                starting_cash: float = STARTING_CASH, tolerance: float = 0.01) -> DataFrame:
    """Each account's cash as fills and transfers imply it, beside the broker's figure.

    `accounts` holds the current read of every account. Fills without a price count as free, and
    are listed in `unpriced_fills`.
    """
    reads = accounts.select("account_id", F.col("fetched_at").alias("read_at"))
    orders = order_states(up_to_read(events, reads, "updated_at", "order_id"))
    value = _or_zero(F.col("filled_qty") * F.col("filled_avg_price"))
    of = lambda side: F.sum(F.when(F.col("side") == side, value))
    traded = orders.groupBy("account_id").agg(
        of("buy").alias("bought"), of("sell").alias("sold"),
        F.count_if((F.col("filled_qty") > 0) & F.col("filled_avg_price").isNull()).alias("unpriced_fills"))
    moves = up_to_read(distinct_transfers(transfers), reads, "booked_at", "transfer_id")
    moved = moves.groupBy("account_id").agg(F.sum(_or_zero(to_double("amount"))).alias("transferred"))
    out = accounts.join(traded, "account_id", "left").join(moved, "account_id", "left").select(
        "account_id", _or_zero("bought").alias("bought"), _or_zero("sold").alias("sold"),
        F.coalesce("unpriced_fills", F.lit(0)).cast("long").alias("unpriced_fills"),
        _or_zero("transferred").alias("transferred"), F.col("cash").alias("broker_cash"))
    implied = F.lit(starting_cash) - F.col("bought") + F.col("sold") + F.col("transferred")
    out = out.withColumn("implied_cash", implied)
    gap = F.col("broker_cash") - F.col("implied_cash")
    out = out.withColumn("difference", F.when(F.abs(gap) < tolerance, 0.0).otherwise(gap))
    return out.select("account_id", "bought", "sold", "unpriced_fills", "transferred", "implied_cash",
                      "broker_cash", "difference", (F.col("difference") == 0).alias("matched"))
