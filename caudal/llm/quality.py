"""Quality classifier: a linear support vector machine on n-gram indicators scaled by naive Bayes.

A feature says whether a text holds a sequence of three bytes anywhere, or a word so many times in a row. It is scaled by the logarithm of
how much more often good texts hold it than bad ones; a hinge-loss model is then fitted to the scaled
features by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.arrays import blocks, text_bytes

GRAMS = 1 << 16
RUNS = (2, 3, 5, 9)  # a word this often in a row, at least
BUCKETS = GRAMS + len(RUNS)


def longest_run(text: bytes) -> int:
    """How often a word stands in a row at most."""
    words = text.split()
    same = np.fromiter(map(eq, words, words[1:]), bool, max(0, len(words) - 1))
    return int(np.diff(np.flatnonzero(~np.concatenate([[False], same, [False]]))).max())


def held_grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the buckets of the three-byte sequences and word runs it holds, ascending."""
    data, offsets = text_bytes(texts)
    seen = np.zeros(GRAMS, bool)
    for first, end in blocks(offsets):
        start = offsets[first]
        part = data[start : offsets[end]].astype(np.uint32)
        grams = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761) >> np.uint32(16)
        for a, b in zip(offsets[first:end] - start, offsets[first + 1 : end + 1] - start):
            seen[grams[a : max(a, b - 2)]] = True
            held = np.flatnonzero(seen)
            seen[held] = False
            run = longest_run(data[start + a : start + b].tobytes())
            yield np.append(held, [GRAMS + i for i, least in enumerate(RUNS) if run >= least]).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """``ratios`` scale the indicators, ``weights`` and ``bias`` are the fitted plane, and ``slope``
    turns a margin into a score."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float

    def margin(self, held: np.ndarray) -> float:
        ratios = self.ratios[held]
        return self.bias + float(self.weights[held] @ ratios) / (float(np.sqrt(ratios @ ratios)) or 1.0)

    def score(self, text: Column | str) -> Column:
        """Column of scores from 0 to 1, at least 0.5 if the text is likelier good than bad.

        Null, empty and very short texts have no features, and all get the score of the bias."""

        def compute(texts: pa.Array) -> pa.Array:
            margins = np.array([self.margin(held) for held in held_grams(texts)], float)
            return pa.array(1 / (1 + np.exp(-np.clip(self.slope * margins, -50, 50))))

        return F.arrow_udf(compute, "double")(text)


def fit(held: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 12, slope: float = 3.0) -> QualityModel:
    """Fit the model to texts given by their buckets. Without both classes it gives every text the one
    there is (good, if there is none)."""
    signs = np.where(good, 1.0, -1.0)
    if len(set(signs)) < 2:
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), float(signs[0]) if len(signs) else 1.0, slope)
    counts = [np.bincount(np.concatenate([h for h, s in zip(held, signs) if s == side]), minlength=BUCKETS) + 1.0 for side in (1, -1)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    rows = [ratios[h] / (np.linalg.norm(ratios[h]) or 1.0) for h in held]
    norms = np.array([r @ r + 1.0 for r in rows])
    most = cost * len(signs) / (2 * np.where(good, good.sum(), (~good).sum()))  # both classes weigh the same
    weights, bias, duals, rng = np.zeros(BUCKETS), 0.0, np.zeros(len(signs)), np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(signs)):
            slack = 1 - signs[i] * (weights[held[i]] @ rows[i] + bias)
            dual = min(max(duals[i] + slack / norms[i], 0.0), most[i])
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[held[i]] += step * rows[i]
                bias += step
                duals[i] = dual
    return QualityModel(ratios, weights, bias, slope)


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 10_000
) -> QualityModel:
    """Learn from documents and a table of labels by id, 1 for good and 0 for bad; rows with other
    labels, without a label or with a null text are left out.

    The fit runs on at most about ``sample_rows`` labels, drawn by chance with a fixed seed; a smaller
    table is used whole. So few labels go to where the texts are, and no text is shuffled. Only the
    features of these rows reach the driver."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good")).where("good in (0, 1)")
    share = min(1.0, sample_rows / max(1, labels.count()))
    drawn = (labels if share == 1 else labels.sample(share, seed=1)).limit(2 * sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(drawn), "id").select("text", "good")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [h.tobytes() for h in held_grams(batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), batch["good"].cast(pa.int32())], ["held", "good"])

    found = rows.mapInArrow(grams, "held binary, good int").toArrow()
    held = [np.frombuffer(h, np.int32) for h in found["held"].to_pylist()]
    return fit(held, found["good"].to_numpy() == 1)
