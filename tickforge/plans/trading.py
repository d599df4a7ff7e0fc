"""The execute-trades job: from signals and broker state to decisions, intents and log records.

`trading_state` gathers the broker-side inputs once; `decide` turns them and a signal table
(symbol, signal, confidence) into every decision table. The daily entry point scores the
watched symbols with the stored models and runs `decide` on those signals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import decisions as ops
from tickforge.operators import reports
from tickforge.plans.common import AS_OF, dataset_key, table
from tickforge.session import scratch_path, stable_path
from tickforge.sources import broker, runlog

RUN_TIME = "2027-01-04 09:35:00"


def trading_state(spark: SparkSession, root: str) -> dict:
    """Watchlists, current accounts, positions, order states, pending pairs and quotes."""
    states = broker.order_states(table(spark, root, "order_events"))
    snaps = table(spark, root, "account_snapshots")
    return {
        "watchlists": table(spark, root, "watchlists"),
        "accounts": broker.current_accounts(snaps),
        "account_reads": broker.current_account_reads(snaps),
        "positions": broker.current_positions(table(spark, root, "position_snapshots")),
        "states": states,
        "pending": reports.pending_symbols(states),
        "quotes": broker.latest_quotes(table(spark, root, "trade_prints")),
    }


def context(state: dict, signals: DataFrame) -> DataFrame:
    return ops.decision_context(state["watchlists"], state["accounts"], signals,
                                state["positions"], state["pending"], state["quotes"])


def decide(state: dict, signals: DataFrame, run_time: str = RUN_TIME) -> dict:
    """Every decision table of one run, as lazy DataFrames."""
    ctx = context(state, signals)
    final = ops.trade_decisions(ctx)
    log = ops.decision_log(final)
    return {
        "context": ctx,
        "cancels": ops.stale_orders(state["states"], state["watchlists"], signals),
        "decisions": final,
        "intents": ops.order_intents(final),
        "log": log.select(*ops.LOG_COLUMNS),
        "records": ops.run_records(log, state["account_reads"], run_time),
    }


def clearance(watchlists: DataFrame, positions: DataFrame, scored: DataFrame) -> DataFrame:
    """Whether each account may trade: not while it holds a watched symbol without a score.

    Such a symbol would count as HOLD, and the signal exit would sell the position. `scored` has the
    symbols with a score. Returns account_id, held_watched, unscored and cleared.
    """
    watched = watchlists.select("account_id", "symbol").distinct()
    held = watched.join(positions.select("account_id", "symbol"), ["account_id", "symbol"], "left_semi")
    held = held.join(scored.select("symbol", F.lit(True).alias("scored")).distinct(), "symbol", "left")
    missing = F.when(F.col("scored").isNull(), F.col("symbol"))
    held = held.groupBy("account_id").agg(F.count("*").alias("held_watched"),
                                          F.sort_array(F.collect_set(missing)).alias("unscored"))
    none = F.array().cast("array<string>")
    return watched.select("account_id").distinct().join(held, "account_id", "left").select(
        "account_id", F.coalesce("held_watched", F.lit(0)).alias("held_watched"),
        F.coalesce("unscored", none).alias("unscored"),
        (F.size(F.coalesce("unscored", none)) == 0).alias("cleared"))


def trading_clearance(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Clearance of every account on the symbols that have live features and enough rows for a model."""
    from tickforge.operators.dataset import time_split
    from tickforge.plans.features import feature_table, live_features
    splits = time_split(feature_table(spark, root)).groupBy("symbol").agg(
        F.count_distinct("split").alias("n"))
    scored = live_features(spark, root, as_of).join(splits.filter("n = 2"), "symbol", "left_semi")
    return clearance(table(spark, root, "watchlists"),
                     broker.current_positions(table(spark, root, "position_snapshots")), scored)


def without_blocked_accounts(state: dict, signals: DataFrame) -> dict:
    """The trading state without the accounts that may not trade."""
    verdicts = clearance(state["watchlists"], state["positions"], signals.filter("scored"))
    blocked = verdicts.filter(~F.col("cleared")).select("account_id")
    return {**state, **{k: state[k].join(blocked, "account_id", "left_anti")
                        for k in ("watchlists", "states")}}


def write_decisions(spark: SparkSession, state: dict, signals: DataFrame, out: str) -> dict:
    """Write the cancel list, then the decisions, then the intents derived from them; read all back."""
    steps = {"cancels": lambda t: ops.stale_orders(state["states"], state["watchlists"], signals),
             "decisions": lambda t: ops.trade_decisions(context(state, signals)),
             "intents": lambda t: ops.order_intents(t["decisions"])}
    tables = {}
    for name, make in steps.items():
        rows = make(tables)
        rows.write.parquet(f"{out}/{name}")
        tables[name] = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
    return tables


def execute(spark: SparkSession, state: dict, signals: DataFrame, run_time: str, out: str,
            log_path: str) -> DataFrame:
    """Write the tables of one run, then append its records to the run log and return them.

    Intents are only written as a table; nothing is sent to a broker. The run log append skips
    runs it already holds, so rerunning a day never duplicates its record.
    """
    decisions = write_decisions(spark, state, signals, out)["decisions"]
    records = ops.run_records(ops.decision_log(decisions), state["account_reads"], run_time)
    records.write.parquet(out + "/records")
    records = spark.read.schema(records.schema).parquet(out + "/records")
    runlog.append_run_log(spark, records, log_path)
    return records


def daily_trading_run(spark: SparkSession, root: str, run_time: str = RUN_TIME,
                      as_of: str = AS_OF) -> DataFrame:
    """The daily entry point for every account: score, cancel, decide, size, emit, log.

    Weekend run times do nothing and return no records. Accounts that hold a watched symbol
    without a score are left out altogether. Models come from the dataset's model
    store, trained first when the store is empty.
    """
    from tickforge.plans import modeling
    state = trading_state(spark, root)
    if not ops.weekday_gate(run_time):
        return spark.createDataFrame([], ops_records_schema(spark, state))
    signals = modeling.generate_signals(spark, root, as_of)
    state = without_blocked_accounts(state, signals)
    log_path = stable_path(spark, "run_log_store", dataset_key(root))
    # The store continues the folder's own run log; appending it again adds nothing.
    runlog.append_run_log(spark, table(spark, root, "bot_runs"), log_path)
    return execute(spark, state, signals, run_time, scratch_path(spark, "runs", dataset_key(root)),
                   log_path)


def ops_records_schema(spark: SparkSession, state: dict):
    empty = spark.createDataFrame([], "symbol string, signal string, confidence double")
    return decide(state, empty)["records"].schema
