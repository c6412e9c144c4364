"""A text quality classifier: naive Bayes log-count ratios under a linear support vector machine.

A text is the set of its n-grams: single words, and runs of one to three word
shapes (capitals, closing punctuation, digits, repetition of the word
before). Each n-gram present counts with the log of how much more often good
texts have it than bad ones. On these scaled indicators, dual coordinate
descent fits a hinge-loss model, and a logistic curve on its margins gives
the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.textbatch import Words, mix, slices

BUCKET_BITS = 15
SLICE_BYTES, SLICE_TEXTS = 500_000, 200  # looked at in one go: each text takes 2 ** BUCKET_BITS bytes of memory
SHAPE_RUNS = 3
_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SIGN = (_CODES > 32) & (_CODES < 127) & ~_UPPER & ~_DIGIT & ~((_CODES >= 97) & (_CODES <= 122))


def _shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A number for the look of each word."""
    total = lambda kind: np.add.reduceat(kind[words.buf].astype(np.int64), words.start)
    upper, digits, signs = total(_UPPER), total(_DIGIT), total(_SIGN)
    last = words.buf[words.start + words.length - 1]
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[words.first[:-1][np.diff(words.first) > 0]] = False
    capitals = np.where(upper > 1, 2, upper)
    shape = np.where(_SIGN[last], last, 0).astype(np.int64)
    for value, size in ((capitals, 3), (np.minimum(digits, 1), 2), (np.minimum(signs, 3), 4), (again, 2)):
        shape = shape * size + value
    return shape.astype(np.uint64)


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every n-gram of a slice, each once a row, in order."""
    words = Words(texts, lower=False)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = words.hashes()
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    shapes = _shapes(words, hashes)
    present = np.zeros((len(texts), 1 << BUCKET_BITS), bool)
    shift = np.uint64(64 - BUCKET_BITS)
    present[row, mix(hashes) >> shift] = True
    run = np.zeros(len(row), np.uint64)
    for size in range(SHAPE_RUNS):
        run = mix(run[:len(row) - size] * np.uint64(31) + shapes[size:] + np.uint64(size + 1))
        whole = row[:len(run)] == row[size:]
        present[row[:len(run)][whole], run[whole] >> shift] = True
        run = np.append(run, np.zeros(size + 1, np.uint64))[:len(row)]
    return np.nonzero(present)


@dataclass
class QualityModel:
    weights: np.ndarray  # per bucket: log-count ratio times the fitted weight
    bias: float
    slope: float
    offset: float

    def score(self, text: Column) -> Column:
        """Probability that a text is good; null counts as empty."""
        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            margins = [np.zeros(0)]
            for part in slices(texts, SLICE_BYTES, SLICE_TEXTS):
                row, bucket = _ngrams(part)
                size = np.maximum(np.bincount(row, minlength=len(part)), 1)
                margins.append(np.bincount(row, self.weights[bucket], len(part)) / np.sqrt(size) + self.bias)
            return pa.array(1 / (1 + np.exp(-(self.slope * np.concatenate(margins) + self.offset))))

        return quality(text)


def _hinge(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, cost: np.ndarray, rounds: int) -> np.ndarray:
    """Weights (the last is the bias) of the L2-regularised hinge loss, by dual coordinate descent."""
    rng = np.random.default_rng(3)
    weights, dual = np.zeros((1 << BUCKET_BITS) + 1), np.zeros(len(rows))
    square = np.array([v @ v for v in values])
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            slope = y[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(cost[i], max(0.0, dual[i] - slope / square[i]))
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * y[i] * values[i]
                dual[i] = new
    return weights


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt's method, with softened targets)."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, at = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (at - [1, 0]))
    return float(at[0]), float(at[1])


def train(rows: list[np.ndarray], good: np.ndarray, rounds: int = 20) -> QualityModel:
    """Fit the model on the n-gram buckets of each row; every fifth row only shapes the score."""
    count = np.stack([np.bincount(np.concatenate([np.zeros(0, np.int64), *[r for r, g in zip(rows, good) if g == side]]), minlength=1 << BUCKET_BITS)
                      for side in (True, False)]) + 1.0
    ratio = np.log(count[0] / (good.sum() + 2)) - np.log(count[1] / ((~good).sum() + 2))
    order = np.random.default_rng(2).permutation(len(rows))
    tune = order[::5] if len(rows) >= 100 and len(set(good[order[::5]])) == 2 else order
    fit = np.setdiff1d(order, tune) if len(tune) < len(order) else order
    values = [np.append(ratio[r] / np.sqrt(max(1, len(r))), 1.0) for r in rows]
    places = [np.append(r, 1 << BUCKET_BITS) for r in rows]
    cost = np.where(good, 0.5 / max(1, good[fit].sum()), 0.5 / max(1, (~good[fit]).sum())) * len(fit)
    weights = _hinge([places[i] for i in fit], [values[i] for i in fit], np.where(good[fit], 1.0, -1.0), cost[fit], rounds)
    margin = np.array([weights[places[i]] @ values[i] for i in tune])
    return QualityModel(ratio * weights[:-1], float(weights[-1]), *_logistic(margin, good[tune]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> QualityModel:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality``) marks 0 or 1.

    At most about ``max_rows`` labels are used, half of each kind where there
    are enough, picked by a hash of the id. Null texts count as empty. If
    only one kind of label is there, nothing can be learned and every text
    scores 0.5.
    """
    usable = labels.where("quality in (0, 1)").select("doc_id", "quality")
    sizes = {r.quality: r["count"] for r in usable.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0, 0.0, 0.0)
    share = F.when(F.col("quality") == 1, min(1.0, max_rows / 2 / sizes[1])).otherwise(min(1.0, max_rows / 2 / sizes[0]))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    @F.arrow_udf("binary")
    def ngrams(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(texts, SLICE_BYTES, SLICE_TEXTS):
            row, bucket = _ngrams(part)
            found += [own.tobytes() for own in np.split(bucket.astype("<u2"), np.searchsorted(row, np.arange(1, len(part))))]
        return pa.array(found, pa.binary())

    # Broadcast: about max_rows ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", ngrams("text").alias("ngrams")).collect()
    rows.sort(key=lambda r: (r.quality, r.ngrams))
    if len({r.quality for r in rows}) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0, 0.0, 0.0)
    return train([np.frombuffer(r.ngrams, "<u2").astype(np.int64) for r in rows], np.array([r.quality == 1 for r in rows]))
