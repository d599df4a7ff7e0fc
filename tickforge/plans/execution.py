"""Execution and exposure jobs over broker tables."""

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators import execution, exposure
from tickforge.plans.broker import ORDER_STATES_SQL, current_positions, order_states
from tickforge.plans.common import table
from tickforge.plans.features import price_return_features
from tickforge.plans.runlog import runs


def order_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of orders per account, to catch a bot that trades twice a day or repeats an order."""
    return execution.order_bursts(order_states(spark, root))


def fill_slippage(spark: SparkSession, root: str) -> DataFrame:
    """What each filled order cost against the market price when it was sent."""
    return execution.fill_slippage(order_states(spark, root), table(spark, root, "trade_prints"))


def decision_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logged trades that were never sent, and orders that never reached the log."""
    return execution.decision_order_audit(runs(spark, root), order_states(spark, root))


def exposure_totals(spark: SparkSession, root: str) -> DataFrame:
    """Money invested per account, per symbol and overall."""
    return exposure.exposure_totals(table(spark, root, "position_snapshots"))


def portfolio_risk(spark: SparkSession, root: str) -> DataFrame:
    """What each account could lose in a day, by the past year's returns."""
    return exposure.portfolio_risk(current_positions(spark, root), price_return_features(spark, root),
                                   table(spark, root, "index_closes"))


# Reference SQL (DuckDB over the raw tables).
ORDER_BURSTS_SQL = ORDER_STATES_SQL + """,
g AS (SELECT *, coalesce(submitted_at - lag(submitted_at) OVER w > INTERVAL 10 MINUTE, true) AS fresh
      FROM s WINDOW w AS (PARTITION BY account_id ORDER BY submitted_at, order_id)),
b AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY account_id ORDER BY submitted_at, order_id
                                      ROWS UNBOUNDED PRECEDING) AS burst FROM g),
r AS (SELECT account_id, min(submitted_at) AS started_at, max(submitted_at) AS ended_at, count(*) AS orders,
             count(*) - count(DISTINCT (symbol, side)) AS repeats FROM b GROUP BY account_id, burst)
SELECT *, CAST(row_number() OVER (PARTITION BY account_id, CAST(started_at AT TIME ZONE 'UTC' AS DATE)
                                  ORDER BY started_at) AS INTEGER) AS burst_of_day
FROM r
"""

FILL_SLIPPAGE_SQL = ORDER_STATES_SQL + """,
o AS (SELECT order_id, account_id, symbol, side, submitted_at, updated_at,
             try_cast(trim(filled_qty) AS DOUBLE) AS filled_qty,
             try_cast(trim(filled_avg_price) AS DOUBLE) AS filled_avg_price
      FROM s WHERE status = 'filled' AND side IN ('buy', 'sell')),
p AS (SELECT DISTINCT ON (trade_id) * FROM trade_prints WHERE price > 0 AND NOT isnan(price)),
j AS (
  SELECT order_id, count(*) AS prints, sum(price * size) / nullif(sum(size), 0) AS market_price,
         arg_max(price, (ts, trade_id)) FILTER (ts <= submitted_at) AS quote
  FROM o JOIN p ON o.symbol = p.symbol AND ts BETWEEN submitted_at - INTERVAL 5 MINUTE AND updated_at
  WHERE filled_qty > 0 AND filled_avg_price > 0
  GROUP BY order_id)
SELECT order_id, account_id, symbol, side, filled_qty, filled_avg_price, prints, quote, market_price,
       100 * (filled_avg_price - quote) / quote * CASE side WHEN 'buy' THEN 1 ELSE -1 END AS slippage_pct,
       filled_qty * quote * slippage_pct / 100 AS cost
FROM o JOIN j USING (order_id)
"""

DECISION_ORDER_AUDIT_SQL = ORDER_STATES_SQL + """,
r AS (SELECT DISTINCT ON (account_id, run_time) * FROM bot_runs),
t AS (SELECT account_id, run_time, unnest(trades) AS t FROM r),
a AS (SELECT account_id, CAST(min(run_time) AS DATE) AS f, CAST(max(run_time) AS DATE) AS l FROM r GROUP BY 1),
u AS (
  SELECT account_id, CAST(run_time AS DATE) AS date, t.ticker AS symbol,
         regexp_extract(t.action, '^(BUY|SELL)') AS side, 1 AS d, 0 AS o
  FROM t WHERE t.ticker IS NOT NULL AND regexp_matches(t.action, '^(BUY|SELL)')
  UNION ALL
  SELECT account_id, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE), symbol, upper(side), 0, 1
  FROM s WHERE side IN ('buy', 'sell'))
SELECT account_id, date, symbol, side, CAST(sum(d) AS BIGINT) AS decisions, CAST(sum(o) AS BIGINT) AS orders,
       CASE WHEN sum(d) = sum(o) THEN 'matched' WHEN sum(d) > sum(o) THEN 'missing_order'
            ELSE 'missing_decision' END AS finding
FROM u JOIN a USING (account_id) WHERE date BETWEEN f AND l GROUP BY ALL
"""

EXPOSURE_TOTALS_SQL = """
WITH p AS (
  SELECT DISTINCT ON (account_id, symbol) account_id, symbol,
         coalesce(try_cast(trim(market_value) AS DOUBLE), 0) AS v,
         coalesce(try_cast(trim(unrealized_pl) AS DOUBLE), 0) AS g
  FROM position_snapshots
  JOIN (SELECT account_id, max(fetched_at) AS fetched_at FROM position_snapshots GROUP BY 1) l
  USING (account_id, fetched_at)),
u AS (
  SELECT 'account' AS level, account_id, NULL AS symbol, v, g FROM p
  UNION ALL SELECT 'symbol', NULL, symbol, v, g FROM p
  UNION ALL SELECT 'total', NULL, NULL, v, g FROM p)
SELECT level, account_id, symbol, count(*) AS positions, sum(v) AS market_value, sum(g) AS pnl,
       100 * sum(v) / nullif((SELECT sum(v) FROM p), 0) AS share_pct
FROM u GROUP BY level, account_id, symbol
"""
