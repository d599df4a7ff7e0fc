"""Realised profit, implied positions and implied cash, against plain loops over small books."""

import datetime as dt
import random
from collections import deque

import pytest

from tickforge import schemas
from tickforge.operators import ledger
from tickforge.sources import broker

T0 = dt.datetime(2025, 1, 6, 15, 0)
STATE = ("order_id string, account_id long, symbol string, side string, filled_qty double, "
         "filled_avg_price double, updated_at timestamp")


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _fifo(orders):
    """Pairs of purchase and sale by walking a queue of open purchases."""
    books, out = {}, {}
    for o, account, symbol, side, qty, price, when in sorted(orders, key=lambda r: (r[6], r[0])):
        if not qty or price is None:
            continue
        book = books.setdefault((account, symbol), deque())
        if side == "buy":
            book.append([o, qty, price, when])
            continue
        while qty and book:
            first = book[0]
            n = min(qty, first[1])
            out[first[0], o] = (n, first[2], price, int((when - first[3]).total_seconds()))
            qty, first[1] = qty - n, first[1] - n
            if not first[1]:
                book.popleft()
    return out


def _pairs(spark, orders):
    rows = ledger.realized_profit(spark.createDataFrame(orders, STATE)).collect()
    got = {(r.buy_order_id, r.sell_order_id): (r.qty, r.buy_price, r.sell_price, r.held_seconds) for r in rows}
    assert len(got) == len(rows)
    assert all(r.profit == pytest.approx(r.qty * (r.sell_price - r.buy_price)) for r in rows)
    return got


def test_sales_close_the_oldest_purchases(spark):
    orders = [("a", 1, "X", "buy", 10.0, 5.0, at(0)), ("b", 1, "X", "buy", 5.0, 6.0, at(1)),
              ("c", 1, "X", "sell", 12.0, 7.0, at(2)), ("d", 1, "X", "sell", 9.0, 8.0, at(3)),
              ("e", 1, "X", "buy", 4.0, 9.0, at(4)), ("f", 1, "X", "sell", 1.0, 9.5, at(5))]
    got = _pairs(spark, orders)
    assert {k: v[0] for k, v in got.items()} == {
        ("a", "c"): 10, ("b", "c"): 2, ("b", "d"): 3, ("e", "f"): 1}
    assert got["a", "c"][3] == 120


def test_realized_profit_equals_a_queue(spark):
    rng = random.Random(3)
    orders = [(f"o{i:04}", rng.randrange(3), rng.choice("XY"), rng.choice(["buy", "sell", "sell", "buy"]),
               rng.choice([0.0, 0.1, 0.3, 1.0, 2.5, 7.0]), rng.choice([None, 9.5, 10.0, 11.25]),
               at(rng.randrange(200))) for i in range(600)]
    want, got = _fifo(orders), _pairs(spark, orders)
    # The queue's binary fractions leave crumbs that exact decimals don't have.
    want = {k: v for k, v in want.items() if v[0] > 1e-9}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def _event(order_id, side, qty, price, when, account=1, symbol="X", status="filled"):
    return (order_id, account, symbol, side, "market", "gtc", qty, qty, price, None, status, T0, when, when)


def _books(spark):
    events = [_event("a", "buy", "10", "2.5", at(1)), _event("a", "buy", "10", "2.5", at(1)),
              _event("b", "sell", "4", None, at(2)), _event("late", "buy", "50", "1", at(90)),
              _event("c", "buy", "1.5", "10", at(3), symbol="Y"), _event("n", "buy", "3", "1", at(1), account=2),
              _event("u", "buy", "3", "1", at(1), account=9)]
    transfers = [(1, 1, "shares_in", "X", "5", None, at(4)), (1, 1, "shares_in", "X", "5", None, at(4)),
                 (2, 1, "deposit", None, None, "100.5", at(5)), (3, 1, "fee", None, None, "bad", at(5)),
                 (4, 1, "withdrawal", None, None, "-7", at(91)), (5, 1, "shares_in", "Z", "none", None, at(5))]
    position = lambda symbol, qty, when: (1, symbol, qty, "long", "1", "1", "1", "0", "0", when)
    positions = [position("X", "16", at(60)), position("X", "16", at(60)), position("W", "2", at(60)),
                 position("X", "99", at(10))]
    account = lambda a, cash, when: (a, "ACTIVE", "USD", cash, "1", "1", when)
    accounts = [account(1, "100060.5", at(30)), account(1, "1", at(0)), account(2, None, at(30)),
                account(3, "100000", at(30))]
    make = spark.createDataFrame
    return (make(events, schemas.ORDER_EVENTS), make(positions, schemas.POSITION_SNAPSHOTS),
            make(accounts, schemas.ACCOUNT_SNAPSHOTS), make(transfers, schemas.TRANSFERS))


def test_positions_are_compared_as_of_their_read(spark):
    got = {(r.account_id, r.symbol): tuple(r)[2:] for r in
           ledger.position_reconciliation(*_books(spark)).collect()}
    assert got == {(1, "X"): (16, 11, 5, False), (1, "Y"): (0, 1.5, -1.5, False), (1, "W"): (2, 0, 2, False),
                   (1, "Z"): (0, 0, 0, True), (2, "X"): (0, 3, -3, False)}


def test_cash_follows_fills_and_transfers(spark):
    events, _, accounts, transfers = _books(spark)
    out = ledger.cash_ledger(events, broker.current_accounts(accounts), transfers)
    got = {r.account_id: tuple(r)[1:] for r in out.collect()}
    assert got == {1: (40, 0, 1, 100.5, 100060.5, 100060.5, 0, True),
                   2: (3, 0, 0, 0, 99997, None, None, None),
                   3: (0, 0, 0, 0, 100000, 100000, 0, True)}


def test_transfers_are_dealt_out_before_they_are_sorted(spark):
    *_, accounts, transfers = _books(spark)
    plan = ledger.cash_ledger(_books(spark)[0], broker.current_accounts(accounts), transfers)
    plan = plan._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.split("Exchange hashpartitioning(transfer_id")[1].split("Exchange")[0]
