"""Window primitives over per-key ordered series.

Frames count rows, not days, and every window is partitioned by the series key, so a symbol's
history is one sorted run inside one task and nothing crosses symbols. Windows that share the
same partitioning and ordering are planned by Spark over a single exchange and sort.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickforge.functions.columns import col, rel


def series(keys=("symbol",), order="date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), Window.currentRow)


def shift(x, k: int, w: WindowSpec) -> Column:
    """Value k rows back, or -k rows ahead when k is negative."""
    return F.lag(col(x), k).over(w) if k >= 0 else F.lead(col(x), -k).over(w)


def diff(x, w: WindowSpec) -> Column:
    return col(x) - F.lag(col(x), 1).over(w)


def pct_change(x, w: WindowSpec, k: int = 1) -> Column:
    """(x[t] - x[t-k]) / x[t-k]; NULL on a missing value or a zero base."""
    return rel(x, F.lag(col(x), k).over(w))


def rolling_mean(x, n: int, w: WindowSpec) -> Column:
    """Trailing mean over n rows, NULL unless all n values exist."""
    f = trailing(w, n)
    return F.when(F.count(col(x)).over(f) == n, F.avg(col(x)).over(f))


def rolling_std(x, n: int, w: WindowSpec) -> Column:
    """Trailing sample standard deviation (divisor n - 1) over n rows, NULL unless all n exist."""
    f = trailing(w, n)
    return F.when(F.count(col(x)).over(f) == n, F.stddev_samp(col(x)).over(f))


def decay(span: float) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def block_length(spans) -> int:
    """Rows per block for the blocked exponential mean.

    Long enough that the slowest weight decays below e^-40 within one block, so a block only
    needs to look back once; short enough that r^-L of the fastest decay stays far
    inside double range.
    """
    slow = max(decay(s) for s in spans)
    fast = min(decay(s) for s in spans)
    length = max(2, math.ceil(40.0 / -math.log(slow)))
    if length * -math.log(fast) > 600:
        raise ValueError("spans too far apart for one block length; compute them separately")
    return length


def with_row_index(df: DataFrame, keys=("symbol",), order="date", name="_i") -> DataFrame:
    """0-based position of each row within its key."""
    return df.withColumn(name, F.row_number().over(series(keys, order)) - 1)


def with_ewm_means(df: DataFrame, specs, keys=("symbol",), order="date", index="_i",
                   length: int = None, seeds: dict = None, keep_sums: bool = False) -> DataFrame:
    """Add weight-normalised exponential means, one per (input, span, output) in specs.

    ema[t] = sum(r^i * x[t-i]) / sum(r^i) over earlier-or-equal rows with a non-null x, with
    r = 1 - 2 / (span + 1); a NULL x contributes to neither sum but still ages the weights. The
    result is NULL only before the first non-null input.

    The infinite recursion is cut into blocks of `length` rows. Inside a block a running sum of
    x * r^-j, scaled back by r^j, gives the block-local sums. The sums at the ends of all earlier
    blocks, folded oldest first, carry the rest of history as a mean and its weight, so a block with
    few inputs or none hides nothing. A series has a block for every two years of days, so the fold is
    short. This is one running-sum window partitioned by (key, block) and one carry lookup,
    planned on the key's existing partitioning. `index` must hold the 0-based row position.

    `seeds` maps an output name to (numerator, denominator) columns holding the sums at the row
    just before the series starts, so a series can resume where a stored one ended.
    `keep_sums` keeps those sums as `<output>_num` and `<output>_den` for the next resume.
    """
    specs = list(specs)
    L = length or block_length([s for _, s, _ in specs])
    blk, pos = "_ewm_blk", "_ewm_pos"
    made = blk not in df.columns
    if made:
        df = with_blocks(df, L, index)
    running = (Window.partitionBy(*keys, blk).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Blocks increase with the order column, so (block, order) is the same row order as
    # `order`: this lookup shares the running sum's sort instead of needing its own.
    before = (Window.partitionBy(*keys).orderBy(blk, order)
              .rowsBetween(Window.unboundedPreceding, -1))
    j = F.col(pos)
    for x, span, out in specs:
        r = decay(span)
        present = col(x).isNotNull()
        num_term = F.when(present, col(x) * F.pow(F.lit(r), -j)).otherwise(F.lit(0.0))
        den_term = F.when(present, F.pow(F.lit(r), -j)).otherwise(F.lit(0.0))
        local_num = F.pow(F.lit(r), j) * F.sum(num_term).over(running)
        local_den = F.pow(F.lit(r), j) * F.sum(den_term).over(running)
        df = df.withColumn("_ewm_ln", local_num).withColumn("_ewm_ld", local_den)
        ends = F.collect_list(F.when((j == (L - 1)) & (F.col("_ewm_ld") > 0), F.struct(
            F.col("_ewm_ln").alias("num"), F.col("_ewm_ld").alias("den"), F.col(index).alias("at")))).over(before)
        num, den = (F.col(c) for c in seeds[out]) if seeds and out in seeds else [F.lit(None).cast("double")] * 2
        start = F.struct(F.try_divide(num, den).alias("mean"), F.coalesce(den, F.lit(0.0)).alias("den"),
                         F.lit(-1).cast(df.schema[index].dataType).alias("at"))
        df = df.withColumn("_ewm_carry", F.aggregate(ends, start, lambda acc, end: _add_block(acc, end, r)))
        mean, weight = F.col("_ewm_carry.mean"), F.col("_ewm_carry.den") * F.pow(
            F.lit(r), F.col(index) - F.col("_ewm_carry.at"))
        own = F.col("_ewm_ld") > 0
        total = F.col("_ewm_ld") + weight
        df = df.withColumn(out, F.when(own, (F.col("_ewm_ln") + F.coalesce(mean, F.lit(0.0)) * weight) / total)
                           .otherwise(mean))
        if keep_sums:
            # A weight that has faded to nothing is still the only one, until there is a new input.
            kept = F.when(F.col(out).isNull(), 0.0).otherwise(F.greatest(total, F.lit(1e-300)))
            df = df.withColumn(out + "_den", kept).withColumn(
                out + "_num", F.coalesce(F.col(out), F.lit(0.0)) * F.col(out + "_den"))
        df = df.drop("_ewm_ln", "_ewm_ld", "_ewm_carry")
    return df.drop(blk, pos) if made else df


def _add_block(acc: Column, end: Column, r: float) -> Column:
    """History up to the end of a block: a mean, its weight and the position it holds for."""
    old = acc["den"] * F.pow(F.lit(r), end["at"] - acc["at"])
    den = end["den"] + old
    mean = (end["num"] + F.coalesce(acc["mean"], F.lit(0.0)) * old) / den
    return F.struct(mean.alias("mean"), den.alias("den"), end["at"].alias("at"))


def with_blocks(df: DataFrame, length: int, index: str = "_i") -> DataFrame:
    """Block number and position inside the block of each row, for `with_ewm_means`."""
    return (df.withColumn("_ewm_blk", F.floor(F.col(index) / length))
            .withColumn("_ewm_pos", F.col(index) % length))
