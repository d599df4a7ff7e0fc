"""As-of lookups: for each query date, the nearest series row on or before (or on or after) it.

Spark has no as-of join. Query dates and series rows are unioned and ordered, and a running
`last(..., ignorenulls)` carries the nearest series row to every query row; this is linear and
streams through one sorted run per partition. A keyed series (bars per symbol) is partitioned by
its key. An unkeyed series (one index) is partitioned by year, and each year starts from the
previous years' last row, computed from one row per year, so no task sees more than a year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ordered(direction: str, by, part):
    keys = list(by) + [part] if part else list(by)
    if direction == "backward":
        order = [F.col("_d").asc(), F.col("_q").asc()]
    else:
        order = [F.col("_d").desc(), F.col("_q").asc()]
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)


def asof(queries: DataFrame, series: DataFrame, value_cols, direction: str = "backward",
         by=(), query_date: str = "date", series_date: str = "date") -> DataFrame:
    """Distinct (by..., query_date) of `queries` with the matched series row.

    Adds `match_date` and the value columns (NULL when nothing matches). backward: latest
    series date <= query date; forward: earliest series date >= query date.
    """
    by = list(by)
    q = queries.select(*by, F.col(query_date).alias("_d")).distinct()
    s = series.select(*by, F.col(series_date).alias("_d"),
                      F.struct(F.col(series_date).alias("match_date"),
                               *[F.col(c) for c in value_cols]).alias("_v"))
    part = None if by else "_yr"
    if part:
        q = q.withColumn(part, F.year("_d"))
        s = s.withColumn(part, F.year("_d"))
    rows = (q.withColumn("_q", F.lit(1)).withColumn("_v", F.lit(None).cast(s.schema["_v"].dataType))
            .unionByName(s.withColumn("_q", F.lit(0))))
    w = _ordered(direction, by, part)
    found = rows.withColumn("_m", F.last("_v", ignorenulls=True).over(w)).filter(F.col("_q") == 1)
    if part:
        found = _carry_years(found, s, direction, part)
    return found.select(*by, F.col("_d").alias(query_date), "_m.match_date",
                        *[F.col("_m." + c).alias(c) for c in value_cols])


def _carry_years(found: DataFrame, s: DataFrame, direction: str, part: str) -> DataFrame:
    """Fill queries that found nothing inside their year from the nearest earlier/later year."""
    if direction == "backward":
        ends = s.groupBy(part).agg(F.max(F.struct("_d", "_v")).alias("_e"))
        cond = F.col("_ey") < F.col(part)
        pick = F.max
    else:
        ends = s.groupBy(part).agg(F.min(F.struct("_d", "_v")).alias("_e"))
        cond = F.col("_ey") > F.col(part)
        pick = F.min
    years = found.select(part).distinct()
    ends = ends.withColumnRenamed(part, "_ey")
    carry = years.join(ends, cond, "inner").groupBy(part).agg(pick("_e").alias("_c"))
    return (found.join(carry, part, "left")
            .withColumn("_m", F.coalesce(F.col("_m"), F.col("_c._v")))
            .drop("_c"))
