"""Bounded training samples of text features, shared by the trained text classifiers."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickforge.llm.common import map_column, stored


def sampled(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most `most` rows, the same ones for the same ids wherever and however often it runs."""
    return rows.filter(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(most)


def sample_matrix(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str, features: Callable,
                  at_least: int, most: int) -> tuple[list[str], np.ndarray, list[np.ndarray]]:
    """Vocabulary, classes and feature indices of the `chosen` (id, target) rows' texts.

    `chosen` is a sample with a bound, so it is broadcast. `features` gives a text's distinct
    features. The vocabulary holds those in `at_least` sampled texts of one class, at most `most`,
    first those whose shares of the two classes differ most for how common they are.
    """
    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(features(t or "")) for t in texts], dtype="object")

    chosen = chosen.select(F.col(id_col).alias("_id"), "target")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = stored(rows.join(F.broadcast(chosen), "_id")
                  .select("target", found("_text").alias("features")), "samples")
    sizes = {r.target: r.n for r in rows.groupBy("target").agg(F.count("*").alias("n")).collect()}
    ones, zeros = sizes.get(1, 0), sizes.get(0, 0)
    in_ones, in_zeros = F.sum("target"), F.sum(1 - F.col("target"))
    shares = F.col("ones") / max(ones, 1) - F.col("zeros") / max(zeros, 1)
    overall = (F.col("ones") + F.col("zeros")) / max(ones + zeros, 1)
    clear = F.round(shares * shares / (overall * (1 - overall) + 1e-3), 9)
    words = (rows.select("target", F.explode("features").alias("feature")).groupBy("feature")
             .agg(in_ones.alias("ones"), in_zeros.alias("zeros"))
             .filter((F.col("ones") >= at_least) | (F.col("zeros") >= at_least))
             .orderBy(clear.desc(), "feature").limit(most))
    vocabulary = [r.feature for r in words.select("feature").collect()]
    index = {f: i for i, f in enumerate(vocabulary)}

    @F.pandas_udf("array<int>")
    def indexed(lists: pd.Series) -> pd.Series:
        return pd.Series([[index[f] for f in fs if f in index] for fs in lists], dtype="object")

    table = rows.select("target", indexed("features").alias("at")).collect()
    return (vocabulary, np.array([r.target for r in table], np.int64),
            [np.array(r["at"], np.int64) for r in table])


def add_linear_score(docs: DataFrame, features: Callable, weights: dict[str, float], bias: float,
                     text_col: str, score_col: str) -> DataFrame:
    """`docs` with the probability that a linear model gives each text's distinct features."""
    keys = weights.keys()

    def score(texts: pa.Array) -> pa.Array:
        margins = np.array([bias + sum(weights[f] for f in sorted(keys & features(t or "")))
                            for t in texts.to_pylist()])
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))), pa.float64())

    return map_column(docs, text_col, score_col, DoubleType(), score)
