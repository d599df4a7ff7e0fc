"""From indicators to model-ready rows: the feature table, its diagnostics and splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge import schemas
from tickforge.operators.indicators import all_features, drop_internal


def feature_rows(clean: DataFrame, label: bool = True, drop_unlabeled: bool = False) -> DataFrame:
    """Every clean bar with all feature columns, before incomplete rows are dropped.

    Rows without a next return, as a symbol's last one, are labelled 0 or, with `drop_unlabeled`, left out.
    """
    cols = schemas.FEATURE_TABLE_COLUMNS if label else schemas.LIVE_FEATURE_COLUMNS
    rows = all_features(clean.select(*schemas.BAR_COLUMNS), label)
    if label and drop_unlabeled:
        rows = rows.filter(F.col("next_return").isNotNull())
    return drop_internal(rows).select(*cols)


def complete(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Rows with a value in every column; the warm-up rows of each symbol fall out here."""
    return rows.na.drop("any")


def feature_table(clean: DataFrame, label: bool = True, drop_unlabeled: bool = False) -> DataFrame:
    return drop_incomplete(feature_rows(clean, label, drop_unlabeled))


def _profiled(rows: DataFrame, skip=("symbol", "date")):
    return [c for c in rows.columns if c not in skip]


def row_profile(rows: DataFrame) -> DataFrame:
    """One aggregation per symbol: row count, complete-row count and NULLs of every column.

    Both diagnostics below are projections of this one small table.
    """
    cols = _profiled(rows)
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(complete(rows.columns)).alias("_complete"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def null_profile_of(profile: DataFrame) -> DataFrame:
    """Missing values per symbol and column, only where there are some."""
    cols = [c for c in profile.columns if c not in ("symbol", "_rows", "_complete")]
    stack = "stack({}, {}) as (feature_column, nulls)".format(
        len(cols), ", ".join(f"'{c}', `{c}`" for c in cols))
    return profile.selectExpr("symbol", stack).filter(F.col("nulls") > 0)


def cleanup_counts_of(profile: DataFrame) -> DataFrame:
    """Rows per symbol before and after dropping incomplete rows."""
    return profile.select("symbol", F.col("_rows").alias("rows_before"),
                          F.col("_complete").alias("rows_after"),
                          (F.col("_rows") - F.col("_complete")).alias("dropped"))


def null_profile(rows: DataFrame) -> DataFrame:
    return null_profile_of(row_profile(rows))


def cleanup_counts(rows: DataFrame) -> DataFrame:
    return cleanup_counts_of(row_profile(rows))


def time_split(features: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Chronological split per symbol: the first floor(n * fraction) rows train, the rest test."""
    w = Window.partitionBy("symbol").orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    rn = F.row_number().over(w)
    return (features.withColumn("row_number", rn.cast("int"))
            .withColumn("_n", n)
            .withColumn("split", F.when(F.col("row_number") <= F.floor(F.lit(float(fraction)) *
                                                                       F.col("_n")),
                                        F.lit("train")).otherwise(F.lit("test")))
            .drop("_n"))


def latest_row(df: DataFrame, keys=("symbol",), order="date") -> DataFrame:
    """The newest row of every key."""
    rest = [c for c in df.columns if c not in keys]
    ordered = [order] + [c for c in rest if c != order]
    top = df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_r"))
    return top.select(*keys, *[F.col("_r." + c).alias(c) for c in rest])


def lookback(bars: DataFrame, as_of, days: int | None = 120) -> DataFrame:
    """The trailing slice as_of - days < date <= as_of used for scoring; all history without `days`."""
    as_of = F.to_date(F.lit(str(as_of)))
    upto = bars.filter(F.col("date") <= as_of)
    return upto if days is None else upto.filter(F.col("date") > F.date_sub(as_of, days))
