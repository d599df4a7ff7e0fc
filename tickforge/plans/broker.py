"""Broker state jobs: accounts, positions, order states and quotes."""

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators import reports
from tickforge.plans.common import dataset_key, table
from tickforge.session import stable_path
from tickforge.sources import broker


def current_accounts(spark: SparkSession, root: str) -> DataFrame:
    return broker.current_accounts(table(spark, root, "account_snapshots"))


def current_positions(spark: SparkSession, root: str) -> DataFrame:
    return broker.current_positions(table(spark, root, "position_snapshots"))


def order_states(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order, with the raw qty text kept for reports."""
    return broker.order_states(table(spark, root, "order_events"))


def order_state_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the folder's order events into the persistent order table and return it."""
    from tickforge.streaming.orders import merge_order_events
    path = stable_path(spark, "orders", dataset_key(root))
    merge_order_events(spark, table(spark, root, "order_events"), path)
    return read_order_table(spark, path)


def read_order_table(spark: SparkSession, path: str) -> DataFrame:
    from tickforge.streaming.orders import read_order_state
    return read_order_state(spark, path).select(*broker.ORDER_STATE_COLUMNS)


def latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    return broker.latest_quotes(table(spark, root, "trade_prints"))


def pending_symbols(spark: SparkSession, root: str) -> DataFrame:
    return reports.pending_symbols(order_states(spark, root))


def recent_closed_orders(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports.recent_closed_orders(order_states(spark, root), k)


def account_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.account_summary(current_accounts(spark, root))


def open_positions_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_positions(current_positions(spark, root))


def approx_distinct_accounts(spark: SparkSession, root: str) -> DataFrame:
    from tickforge.operators.sketches import order_popularity
    return order_popularity(order_states(spark, root))


# Reference SQL (DuckDB over the raw tables) for the broker-state queries.
ORDER_STATES_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY updated_at DESC, received_at DESC, status DESC) AS rn
    FROM order_events) t
  WHERE rn = 1)
"""

CURRENT_ACCOUNTS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC) AS rn
    FROM account_snapshots) t
  WHERE rn = 1),
reads AS (
  SELECT account_id, count(DISTINCT fetched_at) AS reads FROM account_snapshots
  GROUP BY account_id)
SELECT l.account_id, status, currency,
       try_cast(trim(cash) AS DOUBLE) AS cash,
       try_cast(trim(portfolio_value) AS DOUBLE) AS portfolio_value,
       try_cast(trim(buying_power) AS DOUBLE) AS buying_power,
       fetched_at, reads
FROM latest l JOIN reads r ON l.account_id = r.account_id
"""

ACCOUNT_SUMMARY_SQL = """
WITH a AS (""" + CURRENT_ACCOUNTS_SQL + """)
SELECT account_id, status, cash, portfolio_value,
       100 * ((portfolio_value - 100000.0) / 100000.0) AS total_return_pct
FROM a
"""

LATEST_QUOTES_SQL = """
SELECT symbol, price, ts, trade_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, trade_id DESC) AS rn
  FROM trade_prints WHERE price > 0 AND NOT isnan(price)) t
WHERE rn = 1
"""

PENDING_SYMBOLS_SQL = ORDER_STATES_SQL + """
SELECT account_id, symbol, count(*) AS open_orders,
       coalesce(sum(CASE WHEN side = 'buy' THEN try_cast(trim(qty) AS DOUBLE) END), 0.0)
         AS open_buy_qty
FROM s WHERE status NOT IN ('filled', 'canceled', 'expired', 'rejected')
GROUP BY account_id, symbol
"""

CURRENT_POSITIONS_SQL = """
SELECT DISTINCT p.account_id, p.symbol, try_cast(trim(qty) AS BIGINT) AS qty,
       try_cast(trim(avg_entry_price) AS DOUBLE) AS entry_price,
       try_cast(trim(current_price) AS DOUBLE) AS current_price,
       try_cast(trim(unrealized_pl) AS DOUBLE) AS pnl,
       try_cast(trim(unrealized_plpc) AS DOUBLE) AS pnl_pct, p.fetched_at
FROM position_snapshots p
JOIN (SELECT account_id, max(fetched_at) AS f FROM position_snapshots GROUP BY account_id) l
  ON p.account_id = l.account_id AND p.fetched_at = l.f
"""

ORDER_STATE_MERGE_SQL = ORDER_STATES_SQL + """,
counts AS (SELECT order_id, count(*) AS event_count
           FROM (SELECT DISTINCT order_id, status, updated_at FROM order_events) t
           GROUP BY order_id)
SELECT s.order_id, account_id, symbol, side, order_type, time_in_force,
       try_cast(trim(qty) AS DOUBLE) AS qty, try_cast(trim(filled_qty) AS DOUBLE) AS filled_qty,
       try_cast(trim(filled_avg_price) AS DOUBLE) AS filled_avg_price, status, submitted_at,
       updated_at, status NOT IN ('filled', 'canceled', 'expired', 'rejected') AS is_open,
       event_count
FROM s JOIN counts c ON s.order_id = c.order_id
"""

RECENT_CLOSED_ORDERS_SQL = ORDER_STATES_SQL + """
SELECT account_id, CAST(rank AS INTEGER) AS rank, order_id,
       CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS date, upper(side) AS side, symbol, qty,
       status,
       coalesce(printf('%.2f', try_cast(trim(filled_avg_price) AS DOUBLE)), 'pending')
         AS price_text
FROM (SELECT *, row_number() OVER (PARTITION BY account_id
                                   ORDER BY submitted_at DESC, order_id) AS rank
      FROM s WHERE status IN ('filled', 'canceled', 'expired', 'rejected')) t
WHERE rank <= 20
"""

OPEN_POSITIONS_REPORT_SQL = """
WITH p AS (""" + CURRENT_POSITIONS_SQL + """)
SELECT account_id, symbol, qty, entry_price, current_price, pnl,
       100 * pnl_pct AS pnl_pct_points,
       count(*) OVER (PARTITION BY account_id) AS position_count
FROM p
"""


def order_fill_latency(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_fill_latency(order_states(spark, root))
