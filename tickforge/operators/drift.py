"""Feature drift: how far each month's model inputs lie from those a symbol's model was trained on."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge import schemas
from tickforge.operators.dataset import feature_table, time_split


def training_rows(clean: DataFrame) -> DataFrame:
    """The feature rows that each symbol's model is trained on."""
    return time_split(feature_table(clean)).filter("split = 'train'").select(
        "symbol", "date", *schemas.MODEL_INPUTS)


def monthly_scoring_rows(clean: DataFrame, after: DataFrame, days: int = 120) -> DataFrame:
    """Scoring rows of every month that begins after a symbol's `last_trained` date.

    A month is scored on the `days` days up to its end, so a bar serves several months. Each month's
    slice is a series of its own, and one pass over the bars computes all of them.
    """
    bars = clean.join(after, "symbol").withColumn("month", F.explode(F.sequence(
        F.trunc("date", "month"), F.trunc(F.date_add("date", days - 1), "month"), F.expr("INTERVAL 1 MONTH"))))
    bars = bars.filter((F.col("month") > F.col("last_trained"))
                       & (F.date_sub(F.last_day("month"), days) < F.col("date")))
    series = bars.withColumn("symbol", F.struct("symbol", "month"))
    rows = feature_table(series, label=False).filter(F.trunc("date", "month") == F.col("symbol.month"))
    return rows.select("symbol.symbol", "symbol.month", "date", *schemas.MODEL_INPUTS)


def _long(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per model input."""
    inputs = schemas.MODEL_INPUTS
    return rows.select(*keys, *[F.col(c).cast("double") for c in inputs]).unpivot(
        list(keys), inputs, "feature", "value")


def feature_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Means, deviations and the distance of the distributions per symbol, month and model input.

    The distance is the largest gap between the two shares of rows up to any value. It always occurs
    at a scored value or just below one, so each scored value only needs its rank among the training
    rows, and one ordered pass ranks all months at once.
    """
    rows = _long(training.withColumn("month", F.lit(None).cast("date")), "symbol", "month").unionByName(
        _long(scoring, "symbol", "month"))
    # Adding zero turns a negative zero into the same value as a positive one.
    rows = rows.withColumn("v", F.round("value", 9) + F.lit(0.0))
    both = Window.partitionBy("symbol", "feature")
    month = Window.partitionBy("symbol", "feature", "month")
    trained = F.when(F.col("month").isNull(), F.col("value"))
    rows = rows.withColumns({
        "train_rows": F.count(trained).over(both), "train_mean": F.avg(trained).over(both),
        "train_stddev": F.stddev_samp(trained).over(both),
        "upto": F.count(trained).over(both.orderBy("v").rangeBetween(Window.unboundedPreceding, 0)),
        "equal": F.count(trained).over(Window.partitionBy("symbol", "feature", "v"))})
    rows = rows.filter("month IS NOT NULL AND train_rows > 0").withColumns({
        "n": F.count("*").over(month),
        "own_upto": F.count("*").over(month.orderBy("v").rangeBetween(Window.unboundedPreceding, 0)),
        "own_equal": F.count("*").over(Window.partitionBy("symbol", "feature", "month", "v"))})
    gap = lambda a, b: F.abs(a / F.col("train_rows") - b / F.col("n"))
    widest = F.greatest(gap(F.col("upto"), F.col("own_upto")),
                        gap(F.col("upto") - F.col("equal"), F.col("own_upto") - F.col("own_equal")))
    return rows.groupBy("symbol", "month", "feature").agg(
        F.first("train_rows").alias("train_rows"), F.count("*").alias("scored_rows"),
        F.first("train_mean").alias("train_mean"), F.avg("value").alias("scored_mean"),
        F.first("train_stddev").alias("train_stddev"), F.stddev_samp("value").alias("scored_stddev"),
        F.max(widest).alias("distance"))
