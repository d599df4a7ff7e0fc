"""Approximate aggregates for monitoring: quantile and distinct-count sketches.

Both are mergeable sketches (Greenwald-Khanna summaries and HyperLogLog), so every task
reduces its share of a hot key to one small sketch before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.columns import first_of_utc_month

QUANTILES = [0.01, 0.05, 0.5, 0.95, 0.99]


def return_quantiles(returns: DataFrame, value: str = "return_cc", by=("symbol",),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate tail and median quantiles per key; each value is an observed value whose
    rank is within n / accuracy of the exact quantile's rank."""
    vals = returns.filter(F.col(value).isNotNull())
    q = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, QUANTILES, accuracy).alias("_q"))
    names = ["q01", "q05", "q50", "q95", "q99"]
    return q.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def order_popularity(states: DataFrame, lg_k: int = 14) -> DataFrame:
    """Orders, approximate distinct accounts and buy share per symbol and UTC month.

    A sketch starts as a short list and only grows with the accounts it has seen, to 2 ** lg_k cells, so
    many small groups take little memory.
    """
    m = states.withColumn("month", first_of_utc_month("submitted_at"))
    agg = m.groupBy("symbol", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k)).alias("_acc"),
        F.avg(F.when(F.col("side") == "buy", 1.0).otherwise(0.0)).alias("buy_share"))
    return agg.select("symbol", "month", "orders",
                      F.least(F.greatest(F.col("_acc"), F.lit(1)), F.col("orders"))
                      .alias("accounts"), "buy_share")
