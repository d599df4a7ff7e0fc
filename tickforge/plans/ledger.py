"""Bookkeeping jobs: what fills and transfers imply, compared with the broker's snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators import ledger
from tickforge.plans.broker import current_accounts, order_states
from tickforge.plans.common import table


def realized_profit(spark: SparkSession, root: str) -> DataFrame:
    """Profit of every closed trade, first in, first out."""
    return ledger.realized_profit(order_states(spark, root))


def position_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Positions implied by fills and transfers against the broker's, to catch missed fills."""
    return ledger.position_reconciliation(*(table(spark, root, t) for t in (
        "order_events", "position_snapshots", "account_snapshots", "transfers")))


def cash_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Cash implied by fills and transfers against the broker's."""
    return ledger.cash_ledger(table(spark, root, "order_events"), current_accounts(spark, root),
                              table(spark, root, "transfers"))


# Reference SQL (DuckDB over the raw tables).
REALIZED_PROFIT_SQL = """
SELECT * RENAME (closed_qty AS qty) FROM (
WITH s AS (
  SELECT *, try_cast(trim(filled_qty) AS DECIMAL(28, 9)) AS q,
         try_cast(trim(filled_avg_price) AS DOUBLE) AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
          ORDER BY updated_at DESC, received_at DESC, status DESC) AS rn FROM order_events) t
  WHERE rn = 1),
n AS (
  SELECT *, sum(CASE WHEN side = 'buy' THEN q ELSE -q END) OVER w AS net,
         sum(CASE WHEN side = 'buy' THEN q ELSE 0 END) OVER w AS bought
  FROM s WHERE q > 0 AND p IS NOT NULL
  WINDOW w AS (PARTITION BY account_id, symbol ORDER BY updated_at, order_id ROWS UNBOUNDED PRECEDING)),
c AS (
  SELECT *, bought - (net - least(0, min(net) OVER (PARTITION BY account_id, symbol
                                     ORDER BY updated_at, order_id ROWS UNBOUNDED PRECEDING))) AS closed
  FROM n),
e AS (
  SELECT *, coalesce(lag(closed) OVER (PARTITION BY account_id, symbol ORDER BY updated_at, order_id), 0)
         AS before FROM c)
SELECT b.account_id, b.symbol, b.order_id AS buy_order_id, s.order_id AS sell_order_id,
       CAST(least(b.bought, s.closed) - greatest(b.bought - b.q, s.before) AS DOUBLE) AS closed_qty,
       b.p AS buy_price, s.p AS sell_price, closed_qty * (s.p - b.p) AS profit,
       CAST(floor((epoch_us(s.updated_at) - epoch_us(b.updated_at)) / 1000000) AS BIGINT) AS held_seconds
FROM e b JOIN e s ON b.account_id = s.account_id AND b.symbol = s.symbol
 AND b.side = 'buy' AND s.side = 'sell' AND b.bought > s.before AND b.bought - b.q < s.closed)
"""

POSITION_RECONCILIATION_SQL = """
WITH p AS (SELECT account_id, max(fetched_at) AS f FROM position_snapshots GROUP BY 1),
a AS (SELECT account_id, max(fetched_at) AS f FROM account_snapshots GROUP BY 1),
r AS (SELECT account_id, coalesce(p.f, a.f) AS f FROM p FULL JOIN a USING (account_id)),
s AS (
  SELECT * FROM (SELECT e.*, row_number() OVER (PARTITION BY order_id
                   ORDER BY updated_at DESC, received_at DESC, status DESC) AS rn
                 FROM order_events e JOIN r ON e.account_id = r.account_id AND updated_at <= f) t
  WHERE rn = 1),
u AS (
  SELECT DISTINCT ON (account_id, symbol) account_id, symbol,
         coalesce(try_cast(trim(qty) AS DOUBLE), 0) AS held, 0 AS implied
  FROM position_snapshots JOIN r USING (account_id) WHERE fetched_at = f
  UNION ALL
  SELECT account_id, symbol, 0, CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END
                                * coalesce(try_cast(trim(filled_qty) AS DOUBLE), 0) FROM s
  UNION ALL
  SELECT account_id, symbol, 0, coalesce(try_cast(trim(qty) AS DOUBLE), 0)
  FROM (SELECT DISTINCT ON (transfer_id) * FROM transfers) t JOIN r USING (account_id)
  WHERE booked_at <= f AND symbol IS NOT NULL AND qty IS NOT NULL)
SELECT account_id, symbol, sum(held) AS held_qty, sum(implied) AS implied_qty,
       CASE WHEN abs(sum(held) - sum(implied)) < 0.000001 THEN 0
            ELSE sum(held) - sum(implied) END AS difference, difference = 0 AS matched
FROM u GROUP BY ALL
"""

CASH_LEDGER_SQL = """
WITH r AS (
  SELECT DISTINCT ON (account_id) account_id, fetched_at AS f, try_cast(trim(cash) AS DOUBLE) AS cash
  FROM account_snapshots ORDER BY account_id, fetched_at DESC),
s AS (
  SELECT account_id, side, try_cast(trim(filled_qty) AS DOUBLE) AS q,
         try_cast(trim(filled_avg_price) AS DOUBLE) AS p
  FROM (SELECT e.*, row_number() OVER (PARTITION BY order_id
          ORDER BY updated_at DESC, received_at DESC, status DESC) AS rn
        FROM order_events e JOIN r ON e.account_id = r.account_id AND updated_at <= f) t
  WHERE rn = 1),
o AS (
  SELECT account_id, sum(q * p) FILTER (side = 'buy') AS bought, sum(q * p) FILTER (side = 'sell') AS sold,
         count(*) FILTER (q > 0 AND p IS NULL) AS unpriced_fills
  FROM s GROUP BY 1),
m AS (
  SELECT account_id, sum(try_cast(trim(amount) AS DOUBLE)) AS transferred
  FROM (SELECT DISTINCT ON (transfer_id) * FROM transfers) t JOIN r USING (account_id)
  WHERE booked_at <= f GROUP BY 1),
j AS (
  SELECT account_id, coalesce(o.bought, 0) AS bought, coalesce(o.sold, 0) AS sold,
         coalesce(o.unpriced_fills, 0) AS unpriced_fills, coalesce(m.transferred, 0) AS transferred,
         cash AS broker_cash
  FROM r LEFT JOIN o USING (account_id) LEFT JOIN m USING (account_id))
SELECT *, 100000 - bought + sold + transferred AS implied_cash,
       CASE WHEN abs(broker_cash - implied_cash) < 0.01 THEN 0 ELSE broker_cash - implied_cash END
         AS difference, difference = 0 AS matched
FROM j
"""
