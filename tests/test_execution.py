"""Order bursts, slippage and risk on small hand-made books."""

import datetime as dt

import pytest

from tickforge import schemas
from tickforge.operators import execution, exposure

T0 = dt.datetime(2026, 12, 30, 23, 50)
STATE = ("order_id string, account_id long, symbol string, side string, status string, filled_qty double, "
         "filled_avg_price double, submitted_at timestamp, updated_at timestamp")


def at(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def order(i, sent, done=None, side="buy", price=10.0, symbol="X", account=1):
    return (f"o{i}", account, symbol, side, "filled", 2.0, price, sent, done or sent)


def test_bursts_break_after_ten_minutes(spark):
    orders = [order(1, at(0)), order(2, at(10)), order(3, at(20, 1)), order(4, at(30), side="sell"),
              order(5, at(0), account=2)]
    got = sorted(tuple(r) for r in execution.order_bursts(spark.createDataFrame(orders, STATE)).collect())
    assert got == [(1, at(0), at(10), 2, 1, 1), (1, at(20, 1), at(30), 2, 0, 1), (2, at(0), at(0), 1, 0, 1)]


def test_slippage_sees_prints_on_both_bounds(spark):
    tick = lambda i, when, price, size=10, symbol="X": (i, symbol, price, size, "N", [], when)
    prints = [tick(1, at(-5), 8.0), tick(1, at(-5), 8.0), tick(2, at(-5, -1), 1.0), tick(3, at(0), 9.0),
              tick(4, at(0), 10.0), tick(5, at(100), 20.0, 30), tick(6, at(100, 1), 99.0), tick(7, at(1), None),
              tick(8, at(1), 0.0), tick(9, at(200), 5.0, 0), tick(10, at(1), 7.0, symbol="x")]
    orders = [order(1, at(0), at(100), price=11.0), order(2, at(190), at(200), side="sell"),
              order(3, at(300), at(400)), order(4, at(0), at(0), side="sell", price=9.0)]
    out = execution.fill_slippage(spark.createDataFrame(orders, STATE), spark.createDataFrame(prints, schemas.TRADE_PRINTS))
    got = {r.order_id: tuple(r)[6:] for r in out.collect()}
    assert got == {"o1": (4, 10, pytest.approx((80 + 90 + 100 + 600) / 60), pytest.approx(10), pytest.approx(2)),
                   "o2": (1, None, None, None, None),
                   "o4": (3, 10, pytest.approx(9), pytest.approx(10), pytest.approx(2))}


def test_risk_ranks_whole_days(spark):
    day = lambda i: dt.date(2026, 1, 1) + dt.timedelta(days=i)
    sessions = spark.createDataFrame([(day(i), 1.0) for i in range(300)], schemas.INDEX_CLOSES)
    returns = spark.createDataFrame([("X", day(i), -i / 1000 if i % 2 else None) for i in range(300)],
                                    "symbol string, date date, return_cc double")
    positions = spark.createDataFrame([(1, "X", 10, 5.0), (1, "Y", 1, 50.0), (1, "Z", None, 1.0), (2, "X", 1, None)],
                                      "account_id long, symbol string, qty long, current_price double")
    got = {r.account_id: tuple(r)[1:] for r in exposure.portfolio_risk(positions, returns, sessions).collect()}
    worst = [0.05 * i for i in range(299, 0, -2)]
    assert got == {1: (100, 1, pytest.approx(worst[12]), pytest.approx(worst[2]), pytest.approx(sum(worst[:13]) / 13)),
                   2: (0, 1, 0, 0, 0)}


def test_levels_add_up(spark):
    row = lambda a, s, v, pl: (a, s, "1", "long", "1", "1", v, pl, "0", T0)
    rows = [row(1, "X", "10", "1"), row(1, "X", "10", "1"), row(1, "Y", "bad", None), row(2, "X", "30", "-2")]
    out = exposure.exposure_totals(spark.createDataFrame(rows, schemas.POSITION_SNAPSHOTS)).collect()
    assert {tuple(r) for r in out} == {
        ("account", 1, None, 2, 10, 1, 25), ("account", 2, None, 1, 30, -2, 75), ("symbol", None, "X", 2, 40, -1, 100),
        ("symbol", None, "Y", 1, 0, 0, 0), ("total", None, None, 3, 40, -1, 100)}
