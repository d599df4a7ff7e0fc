"""Run-log and performance report jobs."""

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators import reports
from tickforge.plans.common import REPORT_DATE, clean, table
from tickforge.plans.broker import current_accounts
from tickforge.sources import runlog


def runs(spark: SparkSession, root: str) -> DataFrame:
    return runlog.read_run_log(spark, f"{root.rstrip('/')}/bot_runs.parquet")


def flatten_run_log(spark: SparkSession, root: str) -> DataFrame:
    return runlog.flatten_run_log(runs(spark, root))


def action_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.action_counts(runs(spark, root))


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    return reports.equity_curve(runs(spark, root))


def drawdown_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.drawdown_metrics(equity_curve(spark, root))


def benchmark_return(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    return reports.benchmark_return(equity_curve(spark, root), table(spark, root, "index_closes"),
                                    as_of)


def benchmark_comparison(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    summary = reports.account_summary(current_accounts(spark, root))
    return reports.compare_to_benchmark(summary, benchmark_return(spark, root, as_of))


def relative_equity_curve(spark: SparkSession, root: str) -> DataFrame:
    return reports.relative_equity_curve(equity_curve(spark, root),
                                         table(spark, root, "index_closes"))


def run_gate_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.run_gate_audit(runs(spark, root))


def signal_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.signal_hit_rate(runs(spark, root), clean(spark, root))


def performance_tables(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> dict:
    """Every part of the performance report as named DataFrames.

    Without logged runs the report ends after the account summary and positions.
    """
    from tickforge.plans import broker
    out = {
        "summary": broker.account_summary(spark, root),
        "positions": broker.open_positions_report(spark, root),
        "closed_orders": broker.recent_closed_orders(spark, root),
    }
    log = runs(spark, root)
    if log.isEmpty():
        return out
    out.update({
        "action_counts": reports.action_counts(log),
        "equity_curve": reports.equity_curve(log),
        "risk": reports.drawdown_metrics(reports.equity_curve(log)),
        "benchmark": benchmark_comparison(spark, root, as_of),
    })
    return out


def performance_report(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    """One row per account: return, positions, logged actions, drawdowns and benchmark verdict."""
    from pyspark.sql import functions as F
    t = performance_tables(spark, root, as_of)
    counts = t["positions"].groupBy("account_id").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("pnl").alias("unrealized_pnl"))
    closed = t["closed_orders"].groupBy("account_id").agg(
        F.count(F.lit(1)).alias("recent_closed_orders"))
    out = t["summary"].join(counts, "account_id", "left").join(closed, "account_id", "left")
    if "action_counts" in t:
        out = (out.join(t["action_counts"], "account_id", "left")
               .join(t["risk"].select("account_id", "range_drawdown_pct", "max_drawdown_pct"),
                     "account_id", "left")
               .join(t["benchmark"].select("account_id", "index_return_pct", "verdict"),
                     "account_id", "left"))
    return out


# Reference SQL (DuckDB over the raw tables) for the run-log queries.
DISTINCT_RUNS_SQL = """
WITH r AS (SELECT DISTINCT ON (account_id, run_time) * FROM bot_runs)
"""

ACTION_COUNTS_SQL = DISTINCT_RUNS_SQL + """,
t AS (SELECT account_id, unnest(trades) AS t FROM r),
c AS (
  SELECT account_id,
         sum(CASE WHEN starts_with(t.action, 'BUY') THEN 1 ELSE 0 END) AS buys,
         sum(CASE WHEN starts_with(t.action, 'SELL') THEN 1 ELSE 0 END) AS sells,
         sum(CASE WHEN starts_with(t.action, 'SKIP') THEN 1 ELSE 0 END) AS skips
  FROM t GROUP BY account_id),
n AS (SELECT account_id, count(*) AS runs FROM r GROUP BY account_id)
SELECT n.account_id, n.runs, CAST(coalesce(buys, 0) AS BIGINT) AS buys,
       CAST(coalesce(sells, 0) AS BIGINT) AS sells, CAST(coalesce(skips, 0) AS BIGINT) AS skips
FROM n LEFT JOIN c ON n.account_id = c.account_id
"""

EQUITY_CURVE_SQL = DISTINCT_RUNS_SQL + """
SELECT account_id, run_time,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY run_time) AS INTEGER) AS seq,
       CAST(run_time AS DATE) AS date,
       coalesce(try_cast(trim(portfolio_value) AS DOUBLE), 0.0) AS value,
       CAST(100000.0 AS DOUBLE) AS baseline
FROM r
"""

RUN_GATE_AUDIT_SQL = DISTINCT_RUNS_SQL + """
SELECT account_id, run_time, weekday, weekday >= 5 AS weekend, repeat_of_day FROM (
  SELECT account_id, run_time, CAST(isodow(CAST(run_time AS DATE)) - 1 AS INTEGER) AS weekday,
         row_number() OVER (PARTITION BY account_id, CAST(run_time AS DATE)
                            ORDER BY run_time) > 1 AS repeat_of_day
  FROM r) t
WHERE weekday >= 5 OR repeat_of_day
"""

FLATTEN_RUN_LOG_SQL = DISTINCT_RUNS_SQL + """,
u AS (SELECT account_id, run_time, unnest(range(len(trades))) AS pos, trades
      FROM r WHERE trades IS NOT NULL)
SELECT account_id, run_time, CAST(pos AS INTEGER) AS pos, trades[pos + 1].ticker AS ticker,
       trades[pos + 1].signal AS signal, coalesce(trades[pos + 1].action, '') AS action,
       CASE WHEN starts_with(coalesce(trades[pos + 1].action, ''), 'BUY') THEN 'BUY'
            WHEN starts_with(coalesce(trades[pos + 1].action, ''), 'SELL') THEN 'SELL'
            WHEN starts_with(coalesce(trades[pos + 1].action, ''), 'HOLD') THEN 'HOLD'
            WHEN starts_with(coalesce(trades[pos + 1].action, ''), 'SKIP') THEN 'SKIP'
            ELSE 'OTHER' END AS verb,
       trades[pos + 1].confidence AS confidence, trades[pos + 1].timestamp AS decided_at
FROM u
"""

DRAWDOWN_METRICS_SQL = "WITH c AS (" + EQUITY_CURVE_SQL + """),
d AS (
  SELECT *, 100 * ((value - max(value) OVER w) / nullif(max(value) OVER w, 0)) AS dd
  FROM c
  WINDOW w AS (PARTITION BY account_id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT account_id, count(*) AS runs, max(value) AS peak, min(value) AS trough,
       100 * ((min(value) - max(value)) / nullif(max(value), 0)) AS range_drawdown_pct,
       CASE WHEN max(value) <> 0 THEN least(coalesce(min(dd), 0), 0) END AS max_drawdown_pct,
       min(date) AS first_date, max(date) AS latest_date
FROM d GROUP BY account_id HAVING count(*) >= 2
"""

RELATIVE_EQUITY_CURVE_SQL = "WITH c AS (" + EQUITY_CURVE_SQL + """),
n AS (SELECT account_id, count(*) AS n FROM c GROUP BY account_id),
ix AS (SELECT date, close FROM index_closes WHERE close IS NOT NULL),
cc AS (SELECT c.*, ix.close AS index_close FROM c ASOF LEFT JOIN ix ON c.date >= ix.date),
f AS (SELECT account_id, value AS base_value, index_close AS base_close FROM cc WHERE seq = 1)
SELECT cc.account_id, cc.run_time,
       100 * ((cc.value - f.base_value) / nullif(f.base_value, 0)) AS account_return_pct,
       cc.index_close,
       100 * ((cc.index_close - f.base_close) / nullif(f.base_close, 0)) AS index_return_pct
FROM cc JOIN f ON cc.account_id = f.account_id JOIN n ON cc.account_id = n.account_id
WHERE n.n >= 2
"""

BENCHMARK_RETURN_SQL = "WITH c AS (" + EQUITY_CURVE_SQL + """),
s AS (SELECT account_id, min(date) AS start_date FROM c GROUP BY account_id
      HAVING count(*) >= 2),
ix AS (SELECT date, close FROM index_closes
       WHERE close IS NOT NULL AND date < DATE '2027-01-01'),
st AS (
  SELECT s.account_id, s.start_date,
         (SELECT close FROM ix WHERE ix.date >= s.start_date ORDER BY ix.date LIMIT 1)
           AS start_close,
         (SELECT close FROM ix WHERE ix.date >= s.start_date ORDER BY ix.date DESC LIMIT 1)
           AS end_close
  FROM s)
SELECT account_id, start_date, start_close, end_close,
       100 * ((end_close - start_close) / start_close) AS index_return_pct
FROM st WHERE start_close IS NOT NULL
"""


def _signal_hit_rate_sql():
    from tickforge.plans.features import CLEAN_BARS_SQL
    return CLEAN_BARS_SQL + """,
bars AS (
  SELECT symbol, date,
         (close - lag(close) OVER (PARTITION BY symbol ORDER BY date))
           / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS ret
  FROM clean),
r AS (SELECT DISTINCT ON (account_id, run_time) * FROM bot_runs),
t AS (SELECT CAST(run_time AS DATE) AS d, unnest(trades) AS t FROM r),
b AS (SELECT t.ticker AS ticker, d FROM t WHERE t.signal = 'BUY'),
o AS (
  SELECT b.ticker,
         (SELECT ret FROM bars WHERE bars.symbol = b.ticker AND bars.date >= b.d
          ORDER BY bars.date LIMIT 1) AS ret
  FROM b)
SELECT ticker, count(*) AS buy_signals, count(ret) AS evaluated,
       count(*) FILTER (WHERE ret > 0.002) AS hits,
       CAST(count(*) FILTER (WHERE ret > 0.002) AS DOUBLE) / nullif(count(ret), 0) AS hit_rate
FROM o GROUP BY ticker
"""


SIGNAL_HIT_RATE_SQL = _signal_hit_rate_sql()


def _benchmark_comparison_sql():
    from tickforge.plans.broker import ACCOUNT_SUMMARY_SQL
    return f"""
WITH a AS ({ACCOUNT_SUMMARY_SQL}), b AS ({BENCHMARK_RETURN_SQL})
SELECT a.account_id, a.total_return_pct, b.index_return_pct,
       a.total_return_pct > b.index_return_pct AS beating,
       CASE WHEN a.total_return_pct > b.index_return_pct THEN 'BEATING'
            ELSE 'UNDERPERFORMING' END AS verdict
FROM a JOIN b ON a.account_id = b.account_id WHERE a.total_return_pct IS NOT NULL
"""


BENCHMARK_COMPARISON_SQL = _benchmark_comparison_sql()
