from tickforge.plans import trading
from tickforge.plans.common import dataset_key

CTX = ("account_id bigint, symbol string, priority int, signal string, confidence double, "
       "held boolean, qty bigint, pnl_pct double, current_price double, pending boolean, "
       "quote double, cash double")


def ctx(spark, rows):
    return spark.createDataFrame(rows, CTX)


def test_accounts_with_unscored_holdings_do_not_trade(spark):
    watch = spark.createDataFrame([(1, "A"), (1, "B"), (2, "B"), (3, "C"), (3, "C")],
                                  "account_id long, symbol string")
    held = spark.createDataFrame([(1, "A"), (1, "B"), (2, "C")], "account_id long, symbol string")
    got = trading.clearance(watch, held, spark.createDataFrame([("A",)], "symbol string"))
    assert sorted(map(tuple, got.collect())) == [(1, 2, ["B"], False), (2, 0, [], True),
                                                 (3, 0, [], True)]


def test_dataset_key_of_an_address_ignores_the_working_folder(monkeypatch):
    first = dataset_key("store://tables/x/")
    monkeypatch.chdir("/tmp")
    assert dataset_key("store://tables/x") == first
