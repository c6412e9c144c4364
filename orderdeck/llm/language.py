"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed subwords (runs of two to
four bytes, A-Z lower-cased, white space as one mark), and a linear softmax
turns that mean into one probability per language. Both are trained together
by stochastic gradient descent. A temperature, fitted on rows left out of the
training, makes probabilities match how often they are right, and texts below
a limit are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.textbatch import byte_classes, slices, text_bytes

BUCKET_BITS = 14
SUBWORDS = (2, 3, 4)
DIMENSIONS = 16
UNKNOWN = "und"
SHARE = np.dtype([("bucket", "<u2"), ("share", "<f4")])


def _subwords(texts: pa.Array):
    """Bucket of the subword at each byte, per subword length; bucket 2**BUCKET_BITS where a text ends first."""
    raw, at = text_bytes(texts)
    buf = byte_classes(raw).astype(np.uint32)
    filled = np.flatnonzero(np.diff(at))
    for size in SUBWORDS:
        code = np.zeros(len(buf), np.uint32)
        for k in range(size):
            code[:len(buf) - k] |= buf[k:] << np.uint32(8 * k)
        bucket = ((code * np.uint32(2654435761) + np.uint32(size * 40503)) * np.uint32(2246822519)) >> np.uint32(32 - BUCKET_BITS)
        for k in range(1, size):
            last = at[1:][filled] - k
            bucket[last[last >= at[:-1][filled]]] = 1 << BUCKET_BITS
        yield bucket, at[:-1][filled], filled


def _shares(texts: pa.Array) -> list[bytes]:
    """Of each text, the share of its subwords in each bucket, as packed records of ``SHARE``."""
    out = [b""] * len(texts)
    if len(text_bytes(texts)[0]):
        found = list(_subwords(texts))
        starts, filled = found[0][1:]
        ends = np.append(starts[1:], len(found[0][0]))
        for row, first, last in zip(filled, starts, ends):
            count = sum(np.bincount(bucket[first:last], minlength=(1 << BUCKET_BITS) + 1)[:-1] for bucket, _, _ in found)
            buckets = np.flatnonzero(count)
            packed = np.empty(len(buckets), SHARE)
            packed["bucket"], packed["share"] = buckets, count[buckets] / max(1, count.sum())
            out[row] = packed.tobytes()
    return out


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # a row per bucket (embedding times softmax weights), and a last row of zeros
    bias: np.ndarray
    temperature: float
    reject_below: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        total = np.zeros((len(texts), len(self.labels)))
        count = np.zeros(len(texts))
        if len(text_bytes(texts)[0]):
            for bucket, starts, filled in _subwords(texts):
                for label in range(len(self.labels)):
                    total[filled, label] += np.add.reduceat(self.weights[:, label][bucket], starts, dtype=np.float64)
                count[filled] += np.add.reduceat((bucket < 1 << BUCKET_BITS).astype(np.int64), starts)
        return _softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature)

    def predict(self, text: Column) -> Column:
        """Struct of ``lang``, ``score`` (its probability) and ``rejected``.

        A text that is null or has no letter is ``und`` with score 0, rejected.
        """
        labels = pa.array(self.labels, pa.string())

        @F.arrow_udf("lang string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            found = np.concatenate([np.zeros((0, len(labels))), *map(self.probabilities, slices(texts))])
            return pa.StructArray.from_arrays([labels.take(pa.array(found.argmax(1))), pa.array(found.max(1))], ["lang", "score"])

        found = identify(text)
        known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & (found["lang"] != UNKNOWN)
        return F.struct(F.when(known, found["lang"]).otherwise(UNKNOWN).alias("lang"),
                        F.when(known, found["score"]).otherwise(0.0).alias("score"),
                        (~known | (found["score"] < self.reject_below)).alias("rejected"))


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _dense(rows: list) -> np.ndarray:
    x = np.zeros((len(rows), 1 << BUCKET_BITS), np.float32)
    for i, row in enumerate(rows):
        packed = np.frombuffer(row.shares, SHARE)
        x[i, packed["bucket"]] = packed["share"]
    return x


def train(rows: list, labels: list[str], epochs: int = 12, rate: float = 20.0, reject_below: float = 0.4) -> LanguageModel:
    """Fit the model on featurised rows; every fifth one only sets the temperature."""
    rng = np.random.default_rng(1)
    y = np.array([labels.index(r.lang) for r in rows])
    order = rng.permutation(len(rows))
    tune = order[::5] if len(rows) >= 50 else order
    fit = np.setdiff1d(order, tune) if len(rows) >= 50 else order
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    out = rng.normal(0, 0.1, (DIMENSIONS, len(labels))).astype(np.float32)
    bias = np.zeros(len(labels), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(fit), max(1, len(fit) // 32)):
            x = _dense([rows[i] for i in batch])
            mean = x @ embed
            error = _softmax(mean @ out + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= len(batch)
            back = error @ out.T
            out -= 0.1 * step * (mean.T @ error)
            bias -= 0.01 * step * error.sum(0)
            embed -= 10 * step * (x.T @ back)
    weights = embed @ out
    logits = np.concatenate([_dense([rows[i] for i in part]) @ weights + bias for part in np.array_split(tune, max(1, len(tune) // 64))])
    right = np.arange(len(tune)), y[tune]
    losses = {t: -np.log(np.maximum(_softmax(logits / t)[right], 1e-12)).mean() for t in np.geomspace(0.2, 20, 60)}
    return LanguageModel(labels, np.vstack([weights, np.zeros((1, len(labels)), np.float32)]), bias, float(min(losses, key=losses.get)), reject_below)


def fit_language_model(docs: DataFrame, max_rows: int = 4000, reject_below: float = 0.4) -> LanguageModel:
    """Train on the rows of ``docs`` (``doc_id``, ``text``, ``lang``) that have a text with letters and a ``lang``.

    At most about ``max_rows`` rows are used, evenly by language: of a more
    frequent language a share, picked by a hash of the id. Subwords are
    counted where the rows are; the training gets only the counts. A text is
    rejected if its probability is under ``reject_below``. Without any such
    row the model calls every text ``und`` and rejects it.
    """
    nothing = LanguageModel([UNKNOWN], np.zeros(((1 << BUCKET_BITS) + 1, 1), np.float32), np.zeros(1, np.float32), 1.0, reject_below)
    usable = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_rows).collect()}
    if not sizes:
        return nothing
    each = max_rows / len(sizes)
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, each / n))])

    @F.arrow_udf("binary")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in slices(texts) for row in _shares(part)], pa.binary())

    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).where(F.col("text").rlike(r"\p{L}"))
    rows = picked.select("lang", count("text").alias("shares")).collect()
    if not rows:
        return nothing
    rows.sort(key=lambda r: (r.lang, r.shares))
    return train(rows, sorted({r.lang for r in rows}), reject_below=reject_below)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row, from its whole text alone."""
    return (docs.withColumn("_found", model.predict(F.col("text")))
                .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"), "rejected": F.col("_found.rejected")})
                .drop("_found"))
