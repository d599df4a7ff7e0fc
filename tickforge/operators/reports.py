"""Performance reporting over accounts, positions, orders and the run log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.columns import rel, utc_date, weekday
from tickforge.operators.asof import asof
from tickforge.sources.runlog import RUN_KEY, distinct_runs, flatten_run_log

STARTING_CASH = 100000.0


def account_summary(accounts: DataFrame, starting_cash: float = STARTING_CASH) -> DataFrame:
    """Cash, value and total return in percent against a fixed starting cash."""
    return accounts.select(
        "account_id", "status", "cash", "portfolio_value",
        (F.lit(100.0) * rel("portfolio_value", F.lit(float(starting_cash))))
        .alias("total_return_pct"))


def open_positions(positions: DataFrame) -> DataFrame:
    """Current positions with the broker's P/L and the account's position count."""
    return positions.select(
        "account_id", "symbol", "qty", "entry_price", "current_price", "pnl",
        (F.lit(100.0) * F.col("pnl_pct")).alias("pnl_pct_points"),
        F.count(F.lit(1)).over(Window.partitionBy("account_id")).alias("position_count"))


def _count_verb(verb: str) -> F.Column:
    return F.size(F.filter(F.coalesce(F.col("trades"), F.array()),
                           lambda t: F.coalesce(t["action"], F.lit("")).startswith(verb)))


def action_counts(runs: DataFrame) -> DataFrame:
    """Runs per account and the logged decisions starting with BUY, SELL and SKIP.

    Counting happens inside each run's trades array, so there is no explode; each distinct run
    contributes one small row to the final aggregation.
    """
    per_run = distinct_runs(runs.select(*RUN_KEY, "trades")).select(
        "account_id", _count_verb("BUY").alias("b"), _count_verb("SELL").alias("s"),
        _count_verb("SKIP").alias("k"))
    return per_run.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("b").cast("bigint").alias("buys"),
        F.sum("s").cast("bigint").alias("sells"), F.sum("k").cast("bigint").alias("skips"))


def equity_curve(runs: DataFrame, baseline: float = STARTING_CASH) -> DataFrame:
    """Portfolio value at every distinct run; a missing or unparsable value counts as 0."""
    w = Window.partitionBy("account_id").orderBy("run_time")
    value = F.coalesce(F.expr("try_cast(trim(portfolio_value) AS DOUBLE)"), F.lit(0.0))
    return distinct_runs(runs.select(*RUN_KEY, "portfolio_value")).select(
        "account_id", "run_time", F.row_number().over(w).cast("int").alias("seq"),
        F.to_date("run_time").alias("date"), value.alias("value"),
        F.lit(float(baseline)).alias("baseline"))


def drawdown_metrics(curve: DataFrame) -> DataFrame:
    """Peak, trough, range drawdown (time order ignored) and running-peak drawdown."""
    w = Window.partitionBy("account_id").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    dd = curve.withColumn("_peak", F.max("value").over(w)).withColumn(
        "_dd", F.lit(100.0) * rel("value", "_peak"))
    out = dd.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("runs"), F.max("value").alias("peak"),
        F.min("value").alias("trough"), F.min("_dd").alias("_maxdd"),
        F.min("date").alias("first_date"), F.max("date").alias("latest_date"))
    return out.filter(F.col("runs") >= 2).select(
        "account_id", "runs", "peak", "trough",
        (F.lit(100.0) * rel("trough", "peak")).alias("range_drawdown_pct"),
        F.when(F.col("peak") != 0, F.least(F.coalesce(F.col("_maxdd"), F.lit(0.0)), F.lit(0.0)))
        .alias("max_drawdown_pct"),
        "first_date", "latest_date")


def pending_symbols(states: DataFrame) -> DataFrame:
    """(account, symbol) pairs with an open order on either side."""
    open_ = states.filter(F.col("is_open"))
    return open_.groupBy("account_id", "symbol").agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.coalesce(F.sum(F.when(F.col("side") == "buy", F.col("qty"))), F.lit(0.0))
        .alias("open_buy_qty"))


def two_decimals(c) -> F.Column:
    """Fixed two-decimal text of a double, rounding its exact binary value half to even."""
    return F.regexp_replace(F.format_number(c, 2), ",", "")


def recent_closed_orders(states: DataFrame, k: int = 20) -> DataFrame:
    """Per account, the k most recently submitted closed orders, newest first.

    The rank filter becomes a per-partition group limit before the shuffle, so even a very
    active account sends at most k rows per task.
    """
    w = Window.partitionBy("account_id").orderBy(F.col("submitted_at").desc(),
                                                F.col("order_id").asc())
    closed = states.filter(~F.col("is_open")).withColumn("rank", F.row_number().over(w))
    return closed.filter(F.col("rank") <= k).select(
        "account_id", F.col("rank").cast("int").alias("rank"), "order_id",
        utc_date("submitted_at").alias("date"), F.upper("side").alias("side"), "symbol",
        F.col("qty_text").alias("qty"), "status",
        F.coalesce(two_decimals(F.col("filled_avg_price")), F.lit("pending")).alias("price_text"))


def benchmark_return(curve: DataFrame, index: DataFrame, as_of) -> DataFrame:
    """Buy-and-hold index return from each account's first run date to the report date.

    start_close is the first valid close on or after the first run's date, an as-of lookup into the
    index. end_close, the last valid close before the report date, is one row for all accounts.
    """
    as_of = F.to_date(F.lit(str(as_of)))
    starts = curve.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_runs"), F.min("date").alias("date")).filter(F.col("_runs") >= 2)
    valid = index.filter(F.col("close").isNotNull() & (F.col("date") < as_of))
    first = asof(starts, valid, ["close"], direction="forward")
    end = valid.agg(F.max("date").alias("end_date"), F.max_by("close", "date").alias("end_close"))
    out = starts.join(first, "date").withColumnRenamed("date", "start_date").crossJoin(F.broadcast(end))
    out = out.filter(F.col("match_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    return out.select(
        "account_id", "start_date", F.col("close").alias("start_close"), "end_close",
        (F.lit(100.0) * rel("end_close", "close")).alias("index_return_pct"))


def compare_to_benchmark(summary: DataFrame, bench: DataFrame) -> DataFrame:
    """Beating only when the account's return is strictly higher; a tie underperforms."""
    j = summary.filter(F.col("total_return_pct").isNotNull()).join(
        bench.select("account_id", "index_return_pct"), "account_id", "inner")
    beating = F.coalesce(F.col("total_return_pct") > F.col("index_return_pct"), F.lit(False))
    return j.select("account_id", "total_return_pct", "index_return_pct",
                    beating.alias("beating"),
                    F.when(beating, F.lit("BEATING")).otherwise(F.lit("UNDERPERFORMING"))
                    .alias("verdict"))


def relative_equity_curve(curve: DataFrame, index: DataFrame) -> DataFrame:
    """Per run, the account's return since its first run beside the index return.

    The first run's date is itself a run date, so one as-of lookup of the distinct run dates
    serves both the run's and the base close; both come from windows over the account.
    """
    acct = Window.partitionBy("account_id")
    by_seq = Window.partitionBy("account_id").orderBy("seq")
    valid = index.filter(F.col("close").isNotNull())
    closes = asof(curve.select("date"), valid, ["close"], direction="backward").select(
        "date", F.col("close").alias("index_close"))
    runs = (curve.withColumn("_n", F.count(F.lit(1)).over(acct)).filter(F.col("_n") >= 2)
            .join(closes, "date", "left"))
    first = F.first(F.struct("value", "index_close")).over(by_seq)
    out = runs.withColumn("_first", first)
    return out.select(
        "account_id", "run_time",
        (F.lit(100.0) * rel("value", F.col("_first.value"))).alias("account_return_pct"),
        "index_close",
        (F.lit(100.0) * rel("index_close", F.col("_first.index_close")))
        .alias("index_return_pct"))


def run_gate_audit(runs: DataFrame) -> DataFrame:
    """Runs on a weekend or after an earlier run of the same account on the same date."""
    r = distinct_runs(runs.select(*RUN_KEY)).withColumn("_date", F.to_date("run_time"))
    w = Window.partitionBy("account_id", "_date").orderBy("run_time")
    r = (r.withColumn("weekday", weekday("_date").cast("int"))
         .withColumn("weekend", F.col("weekday") >= 5)
         .withColumn("repeat_of_day", F.row_number().over(w) > 1))
    return r.filter(F.col("weekend") | F.col("repeat_of_day")).select(
        "account_id", "run_time", "weekday", "weekend", "repeat_of_day")


def signal_hit_rate(runs: DataFrame, clean: DataFrame, threshold: float = 0.002) -> DataFrame:
    """How often a logged BUY was followed by a next bar up more than the threshold.

    BUY decisions are first reduced to counts per (ticker, run date), so the as-of lookup of
    the outcome bar works on calendar-sized data however many accounts logged the same call.
    """
    buys = flatten_run_log(runs).filter(F.col("signal") == "BUY").withColumn(
        "date", F.to_date("run_time"))
    calls = buys.groupBy(F.col("ticker").alias("symbol"), "date").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("symbol").orderBy("date")
    bars = clean.select("symbol", "date", "close").withColumn(
        "ret", rel("close", F.lag("close").over(w)))
    outcome = asof(calls, bars, ["ret"], direction="forward", by=["symbol"])
    j = calls.join(outcome, ["symbol", "date"], "left")
    ok = F.col("ret").isNotNull()
    out = j.groupBy("symbol").agg(
        F.sum("n").alias("buy_signals"), F.sum(F.when(ok, F.col("n")).otherwise(0)).alias(
            "evaluated"),
        F.sum(F.when(ok & (F.col("ret") > F.lit(threshold)), F.col("n")).otherwise(0))
        .alias("hits"))
    return out.select(
        F.col("symbol").alias("ticker"), F.col("buy_signals").cast("bigint").alias("buy_signals"),
        F.col("evaluated").cast("bigint").alias("evaluated"),
        F.col("hits").cast("bigint").alias("hits"),
        F.try_divide(F.col("hits").cast("double"), F.col("evaluated")).alias("hit_rate"))


def watchlist_coverage(watchlists: DataFrame, clean: DataFrame, live: DataFrame,
                       quotes: DataFrame) -> DataFrame:
    """Per watched (account, symbol): bars, a scoreable row and a quote exist?"""
    entries = watchlists.groupBy("account_id", "symbol").agg(
        (F.count(F.lit(1)) > 1).alias("duplicate_entry"))
    bars = clean.groupBy("symbol").agg(F.max("date").alias("last_bar_date"))
    scored = live.select("symbol").distinct().withColumn("scoreable", F.lit(True))
    quoted = quotes.select("symbol").distinct().withColumn("has_quote", F.lit(True))
    out = (entries.join(bars, "symbol", "left").join(scored, "symbol", "left")
           .join(quoted, "symbol", "left"))
    return out.select(
        "account_id", "symbol", F.col("last_bar_date").isNotNull().alias("has_bars"),
        F.coalesce("scoreable", F.lit(False)).alias("scoreable"),
        F.coalesce("has_quote", F.lit(False)).alias("has_quote"),
        "last_bar_date", "duplicate_entry")


def order_fill_latency(states: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Execution monitoring per symbol and side: orders, fill rate, and approximate median and
    95th-percentile seconds from submission to the fill.

    A filled order's final update is its fill time. Quantiles are mergeable sketches, so a
    heavily traded symbol reduces to one sketch per task before the shuffle.
    """
    filled = F.col("status") == "filled"
    secs = F.when(filled, (F.unix_micros("updated_at") - F.unix_micros("submitted_at"))
                  / F.lit(1e6))
    agg = states.withColumn("_secs", secs).groupBy("symbol", "side").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(filled).alias("filled"),
        F.percentile_approx("_secs", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select(
        "symbol", "side", "orders", "filled",
        (F.col("filled") / F.col("orders")).alias("fill_rate"),
        F.col("_q")[0].alias("median_fill_seconds"), F.col("_q")[1].alias("p95_fill_seconds"))
