"""Quality of texts from how well known good and bad text compresses them.

Two zstandard dictionaries are built, one from good and one from bad labelled texts.
A text like the good ones is smaller with the good dictionary. The difference of the
two sizes, as a share of the text's length, goes through a logistic curve that is
fitted to labelled rows the dictionaries have not seen, which makes it a probability.
How far a text compresses at all enters the curve too: it tells repeated text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import in_small_batches

#: One row in FOLDS is held out of all learning.
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and curve; ``prior`` is the score where nothing could be learned."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    prior: float = 0.5
    level: int = 3

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=self.level)
            out.append(zstandard.ZstdCompressor(level=self.level, dict_data=words, write_checksum=False,
                                                write_content_size=False, write_dict_id=False))
        return out

    def score(self, texts, compressors) -> np.ndarray:
        if not self.weights:
            return np.full(len(texts), self.prior)
        return 1 / (1 + np.exp(-np.clip(features(texts, compressors) @ np.array(self.weights), -40, 40)))


def features(texts, compressors) -> np.ndarray:
    rows = []
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        good, bad = (len(c.compress(raw)) for c in compressors)
        n = len(raw) + 16  # an empty text compresses to a few bytes of frame
        ratio = min(good, bad) / n
        rows.append((1.0, 20 * (bad - good) / n, 4 * ratio, 4 * max(0.0, 0.25 - ratio)))
    return np.array(rows, float).reshape(-1, 4)


def _dictionary(texts: list[str], size: int, level: int) -> bytes:
    samples = [t.encode("utf-8", "replace") for t in texts if t]
    try:
        return zstandard.train_dictionary(size, samples, level=level).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: they are the dictionary
        return b"".join(samples)[:size]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton's method with a little shrinkage; each class has half of the weight on the slope."""
    w = np.zeros(x.shape[1])
    keep = np.diag([1e-6] + [1e-2] * (x.shape[1] - 1)) * len(y) / 100
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + keep, x.T @ (y - p) - keep @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = 1500, longest: int = 20_000,
                dictionary_bytes: int = 32_768, level: int = 3) -> QualityModel:
    """Learn from at most ``per_class`` labelled rows of either class, none of them held out.

    The rows are the first by a hash of their id. Texts over ``longest`` characters are
    not learned from, which bounds what the driver gets; every text can be scored.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    chosen = None
    for value in (0, 1):
        part = (known.where(F.col("quality") == value).select("doc_id", "quality").distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen = part if chosen is None else chosen.union(part)
    rows = (in_small_batches(documents).select("doc_id", "text").where(F.length("text") <= longest)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
            .dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id"))
    y = rows["quality"].to_numpy(int)
    prior = float(y.mean()) if len(y) else 0.5
    if len(set(y)) < 2 or min((y == 0).sum(), (y == 1).sum()) < 4:
        return QualityModel(b"", b"", (), prior, level)
    texts, order = rows["text"].to_numpy(object), np.arange(len(rows))
    build = np.concatenate([order[y == v][::2] for v in (0, 1)])
    rest = np.setdiff1d(order, build)
    model = QualityModel(_dictionary(list(texts[build[y[build] == 1]]), dictionary_bytes, level),
                         _dictionary(list(texts[build[y[build] == 0]]), dictionary_bytes, level), (), prior, level)
    weights = _logistic(features(texts[rest], model.compressors()), y[rest])
    return QualityModel(model.good, model.bad, tuple(weights), prior, level)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good. Null and empty texts get the same score."""
    def score(batches):
        compressors = model.compressors() if model.weights else []
        for texts in batches:
            yield pd.Series(model.score(texts, compressors), dtype="float64")

    score.__annotations__ = {"batches": "Iterator[pd.Series]", "return": "Iterator[pd.Series]"}
    return F.pandas_udf(score, "double", F.PandasUDFType.SCALAR_ITER)(text)
