"""Research jobs: backtests, drift of model inputs and gaps in price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import backtest, calendar, drift
from tickforge.plans.common import clean, dataset_key, table
from tickforge.plans.runlog import runs
from tickforge.session import scratch_path


def replay_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every account's value after each run, had its logged signals been traded from the start."""
    return backtest.replay_signals(runs(spark, root), clean(spark, root))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each month's model inputs against those of the symbol's training rows.

    Training rows are stored once, as they also say from which month on a symbol is scored.
    """
    path = scratch_path(spark, "drift", dataset_key(root))
    drift.training_rows(clean(spark, root)).write.parquet(path)
    training = spark.read.parquet(path)
    after = training.groupBy("symbol").agg(F.max("date").alias("last_trained"))
    return drift.feature_drift(training, drift.monthly_scoring_rows(clean(spark, root), after))


def missing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Runs of trading days that a symbol's price history lacks."""
    return calendar.missing_sessions(clean(spark, root), table(spark, root, "index_closes"))


# Reference SQL (DuckDB over the raw tables).
MISSING_SESSIONS_SQL = """
WITH v AS (
  SELECT symbol, date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume, received_at FROM daily_bars),
b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY received_at DESC,
                   close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
                   high DESC NULLS LAST, low DESC NULLS LAST) AS rn FROM v) t
  WHERE rn = 1 AND isodow(date) < 6 AND coalesce(least(open, high, low, close) > 0, true)
    AND coalesce(high >= low, true)),
d AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM index_closes)),
g AS (
  SELECT s.symbol, d.date, d.n, b.symbol IS NULL AS missing, b.close
  FROM (SELECT symbol, min(date) AS f FROM b JOIN d USING (date) GROUP BY symbol) s JOIN d ON d.date > s.f
  LEFT JOIN b ON b.symbol = s.symbol AND b.date = d.date),
i AS (SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS island FROM g WHERE missing),
r AS (SELECT symbol, min(date) AS first_missing, max(date) AS last_missing, count(*) AS sessions,
             min(n) - 1 AS p, max(n) + 1 AS q FROM i GROUP BY symbol, island)
SELECT r.symbol, first_missing, last_missing, sessions, e.date AS resumed_on,
       100 * (y.close - x.close) / x.close AS jump_pct
FROM r JOIN d s ON s.n = p LEFT JOIN d e ON e.n = q LEFT JOIN b x ON x.symbol = r.symbol AND x.date = s.date
LEFT JOIN b y ON y.symbol = r.symbol AND y.date = e.date
"""
