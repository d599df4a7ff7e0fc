"""Trading sessions and the gaps that a symbol's history has in them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.columns import rel


def missing_sessions(clean: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per unbroken run of sessions without a bar, after a symbol's first one with a bar.

    `sessions` holds the calendar's dates. They are numbered, so that a run is a jump between the
    numbers of two neighbouring bars, and no symbol is paired with days that it lacks. The calendar has
    about 250 days a year whatever the number of symbols, so it is safe to number in one task and to
    broadcast.
    """
    days = sessions.select("date").distinct().withColumn("n", F.row_number().over(Window.orderBy("date")))
    last = days.agg(F.max("n").alias("last_n"))
    series = Window.partitionBy("symbol").orderBy("n")
    bars = clean.select("symbol", "date", "close").join(F.broadcast(days), "date").withColumns({
        "next_n": F.lead("n").over(series), "next_date": F.lead("date").over(series),
        "next_close": F.lead("close").over(series)})
    gaps = bars.crossJoin(F.broadcast(last)).withColumn(
        "to_n", F.coalesce("next_n", F.col("last_n") + 1) - 1).filter("to_n > n")
    day = lambda n, name: F.broadcast(days.select(F.col("n").alias(n), F.col("date").alias(name)))
    gaps = gaps.withColumn("from_n", F.col("n") + 1).join(day("from_n", "first_missing"), "from_n").join(
        day("to_n", "last_missing"), "to_n")
    return gaps.select("symbol", "first_missing", "last_missing", (F.col("to_n") - F.col("n")).cast("long")
                       .alias("sessions"), F.col("next_date").alias("resumed_on"),
                       (100 * rel("next_close", "close")).alias("jump_pct"))
