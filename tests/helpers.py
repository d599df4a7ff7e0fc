import datetime as dt


BAR_SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume bigint"


def bars(spark, closes, symbol="AAA", start=dt.date(2024, 1, 1), highs=None, lows=None,
         opens=None, volumes=None):
    rows = []
    for i, c in enumerate(closes):
        rows.append((symbol, start + dt.timedelta(days=i),
                     opens[i] if opens else c, highs[i] if highs else c,
                     lows[i] if lows else c, c, volumes[i] if volumes else 100))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def column(df, name, order="date"):
    return [r[0] for r in df.orderBy(order).select(name).collect()]


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))
