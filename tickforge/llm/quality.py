"""Text quality by a support vector machine on naive Bayes features.

Each text is the set of its n-gram indicators. Every indicator is scaled by the log ratio of its
shares in good and poor texts, and a linear hinge-loss model is fitted to the scaled indicators by
dual coordinate descent.
"""

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.samples import add_linear_score, sample_matrix, sampled

# Capitals become A, digits 0, line ends a mark of their own; small letters only hold the place.
SHAPES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789\t", b"A" * 26 + b"0" * 10 + b" ")
SMALL = b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
RUNS = re.compile(r"(.)\1{2,}")
REPEATED = (0.01, 0.05, 0.2, 0.5)


def ngram_features(text: str) -> set[str]:
    """Distinct one- and two-word n-grams of a whole text, as words and as forms.

    Words are compared in small letters. A form is how a word is written, not which it is: it keeps the
    capitals, digits and signs. A text in which words follow themselves also has a feature for each
    share of repeats it reaches.
    """
    words = text.encode("utf-8", "replace").replace(b"\n", b" \n ").split(b" ")
    forms = b" ".join(words).translate(SHAPES, SMALL).decode("ascii").split(" ")
    short = {f: RUNS.sub(r"\1\1\1", f) for f in {*forms}}
    plain = text.lower().split()
    repeats = sum(map(eq, words, words[1:])) / len(words)
    return ({*short.values()} | {f"{short[a]} {short[b]}" for a, b in set(zip(forms, forms[1:]))}
            | {f"word {w}" for w in {*plain}} | {f"words {a} {b}" for a, b in set(zip(plain, plain[1:]))}
            | {f"repeats {share}" for share in REPEATED if repeats >= share})


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, width: int) -> np.ndarray:
    """Naive Bayes log ratio of each indicator's share in good and in poor texts, add-one smoothed."""
    counts = [1 + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side]),
                              minlength=width) for side in (0, 1)]
    return np.log(counts[1] / (good.sum() + 2)) - np.log(counts[0] / ((1 - good).sum() + 2))


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, good: np.ndarray, cost: float = 0.1,
              passes: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L2-regularised hinge loss; the bias is a constant feature."""
    w, bias, signs = np.zeros(len(scale)), 0.0, 2.0 * good - 1
    dual = np.zeros(len(rows))
    limit = cost * np.where(good == 1, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    norms = [scale[r] @ scale[r] + 1 for r in rows]
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            r, y = rows[i], signs[i]
            gradient = y * (w[r] @ scale[r] + bias) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), limit[i])
            if new != dual[i]:
                step = (new - dual[i]) * y
                w[r] += step * scale[r]
                bias += step
                dual[i] = new
    return w * scale, bias


def calibrate(margins: np.ndarray, good: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps on the log loss."""
    x, theta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    target = np.where(good == 1, 1 - 1 / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        move = np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (theta - [1.0, 0.0]))
        theta = theta - np.clip(move, -1, 1)
    return float(max(theta[0], 1e-3)), float(theta[1])


@dataclass(frozen=True)
class QualityModel:
    weights: dict[str, float]
    bias: float

    def add_score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """`docs` with the probability of good quality, 0 to 1; NULL counts as an empty text."""
        return add_linear_score(docs, ngram_features, self.weights, self.bias, text_col, score_col)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_labelled: int = 16000,
          max_features: int = 8000) -> QualityModel:
    """Fit on at most `max_labelled` labelled texts: `labels` holds ids and 1 (good) or 0 (poor).

    Rows without a label are left out. With one class only, every score is that class. The model
    keeps the `max_features` n-grams that tell the classes apart best.
    """
    labels = labels.filter(F.col(label_col).isin(0, 1)).dropDuplicates([id_col])
    chosen = sampled(labels, id_col, max_labelled).select(id_col, F.col(label_col).cast("int")
                                                          .alias("target"))
    forms, good, rows = sample_matrix(docs, chosen, id_col, text_col, ngram_features, at_least=5,
                                      most=max_features)
    if not len(good) or good.min() == good.max():
        return QualityModel({}, 30.0 if len(good) and good[0] else -30.0)
    scale = log_count_ratios(rows, good, len(forms))
    weights, bias = fit_hinge(rows, scale, good)
    slope, offset = calibrate(np.array([weights[r].sum() for r in rows]) + bias, good)
    return QualityModel(dict(zip(forms, (slope * weights).tolist())), slope * bias + offset)
