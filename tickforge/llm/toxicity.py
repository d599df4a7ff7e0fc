"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Unlabelled text hides toxic examples, so it can't serve as the negative class. The training risk
takes the toxic share (the class prior) out of the loss on unlabelled text, and never lets that
difference fall below zero: non-negative positive-unlabelled learning.
"""

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.samples import add_linear_score, sample_matrix, sampled

WORD = re.compile(r"[^\W\d_]+")
STEMS = 3, 4, 5


def word_features(text: str) -> set[str]:
    """Distinct lower-case words and word beginnings of a whole text."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words} for n in STEMS))


def fit_positive_unlabelled(rows: list[np.ndarray], confirmed: np.ndarray, width: int, prior: float,
                            steps: int = 400, rate: float = 0.05, decay: float = 1e-5):
    """Weights and bias that minimise the non-negative PU risk of the logistic loss, by Adam.

    rows: feature indices of each text. confirmed: 1 for known positives, 0 for unlabelled ones.
    """
    at, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    positive, unlabelled = confirmed == 1, confirmed == 0
    w, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    w[width] = -1.0
    for step in range(1, steps + 1):
        margin = np.bincount(owner, w[at], len(rows)) + w[width]
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        cost = np.logaddexp(0, margin)  # of calling a text harmless; of calling it toxic: - margin
        harmless_risk = cost[unlabelled].mean() - prior * cost[positive].mean()
        on_unlabelled = p * unlabelled / unlabelled.sum()
        on_positive = positive / positive.sum() * prior
        pull = on_unlabelled - on_positive if harmless_risk >= 0 else p * on_positive - on_unlabelled
        grad = np.append(np.bincount(at, pull[owner], width), pull.sum()) + decay * np.append(
            w[:width], 0)
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    return w[:width], w[width]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def add_score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """`docs` with the probability of toxicity, 0 to 1; NULL and empty texts get the score of no words."""
        return add_linear_score(docs, word_features, self.weights, self.bias, text_col, score_col)


def train(docs: DataFrame, confirmed: DataFrame, prior: float, id_col: str = "doc_id",
          text_col: str = "text", max_confirmed: int = 4000, max_unlabelled: int = 12000,
          max_features: int = 4000) -> ToxicityModel:
    """Fit on at most `max_confirmed` toxic and `max_unlabelled` other texts of `docs`.

    confirmed: a table with the ids of texts known to be toxic. prior: the toxic share expected in
    unlabelled text. Without confirmed texts every score is 0.
    """
    known = sampled(confirmed.select(id_col).distinct(), id_col, max_confirmed)
    others = sampled(docs.select(id_col), id_col, max_unlabelled)
    chosen = known.withColumn("target", F.lit(1)).unionByName(others.withColumn("target", F.lit(0)))
    words, targets, rows = sample_matrix(docs, chosen, id_col, text_col, word_features,
                                         at_least=3, most=max_features)
    if not words or targets.min() == targets.max():
        return ToxicityModel({}, -30.0)
    weights, bias = fit_positive_unlabelled(rows, targets, len(words), prior)
    return ToxicityModel(dict(zip(words, weights.tolist())), float(bias))
