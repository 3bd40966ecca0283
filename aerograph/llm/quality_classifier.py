"""Document quality learnt by co-training on text and on page metadata."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.llm.sampling import draw

_TEXT_FEATURES = 16
_SOURCE_SLOTS = 64
_LANG_SLOTS = 32


def text_features(text: str | None) -> list[float]:
    """Measures of a whole text's content: characters, words and repetition."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * _TEXT_FEATURES
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, n = len(raw), len(words)
    lower, upper, digits = counts[97:123].sum(), counts[65:91].sum(), counts[48:58].sum()
    distinct = len(set(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    punctuation = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    twice = sum(map(bytes.__eq__, words, words[1:]))
    again = sum(map(bytes.__eq__, words, words[12:])) if n > 12 else 0
    return [
        1.0, np.log1p(n), (size - n) / n / 10, upper / size, upper / (lower + upper + 1), digits / size,
        punctuation / size, (counts[46] + counts[44]) / size, counts[33] / size,
        counts[[35, 36, 37, 38, 42, 60, 62, 124]].sum() / size, counts[128:].sum() / size,
        distinct / n, np.log(distinct + 1) / np.log(n + 1.5), twice / n, again / n,
        1 - len(set(lines)) / len(lines),
    ]


def metadata_features(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """One-hot source and language (hashed) and the recorded length."""
    row = np.zeros(2 + _SOURCE_SLOTS + _LANG_SLOTS)
    row[0], row[1] = 1.0, np.log1p(max(n_chars or 0, 0)) / 10
    row[2 + zlib.crc32((source or "").encode()) % _SOURCE_SLOTS] = 1.0
    row[2 + _SOURCE_SLOTS + zlib.crc32((lang or "").encode()) % _LANG_SLOTS] = 1.0
    return row


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method.

    The penalty applies to columns brought to the same spread, so that small
    shares weigh as much as large counts.
    """
    spread = np.where(x.std(0) > 0, x.std(0), 1)
    x, w = x / spread, np.zeros(x.shape[1])
    for _ in range(steps):
        p = predict_logistic(x, w)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w)),
                               x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w / spread


def predict_logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Probability of class 1."""
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


@dataclass
class CoTrainedModel:
    """Weights of both views and of the regression that calibrates and combines them."""

    text: np.ndarray
    metadata: np.ndarray
    combine: np.ndarray

    def predict(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Calibrated probability that a document is of good quality."""
        return predict_logistic(self._views(text, metadata), self.combine)

    def _views(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(text)), np.clip(text @ self.text, -10, 10),
                                np.clip(metadata @ self.metadata, -10, 10)])


def co_train(text: np.ndarray, metadata: np.ndarray, labels: np.ndarray, rounds: int = 5, share: float = 0.05,
             confidence: float = 0.95) -> CoTrainedModel:
    """Train two views that label documents for each other.

    ``labels`` are 1, 0, or -1 for the unlabelled pool.  Each round each view
    hands the other its surest pool documents: at most ``share`` of the pool,
    and only those whose class it gives at least ``confidence``, by
    probabilities calibrated on every fifth labelled document.  Those are kept
    back from training for this and to combine the views, so a view that knows
    little hands over nothing.
    """
    known = np.flatnonzero(labels >= 0)
    held, base, pool = known[::5], np.delete(known, np.s_[::5]), np.flatnonzero(labels < 0)
    views, given = (text, metadata), [np.full(len(labels), -1), np.full(len(labels), -1)]
    for one in given:
        one[base] = labels[base]

    def fit(view: int) -> np.ndarray:
        use = given[view] >= 0
        return fit_logistic(views[view][use], given[view][use])

    def margin(view: int, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(rows)), np.clip(views[view][rows] @ weights[view], -10, 10)])

    both_classes = len(set(labels[held])) == 2
    for _ in range(rounds if len(pool) and both_classes else 0):
        weights = [fit(0), fit(1)]
        for view in (0, 1):
            free = pool[given[1 - view][pool] < 0]
            calibrated = fit_logistic(margin(view, held), labels[held])
            p = predict_logistic(margin(view, free), calibrated)
            surest = np.argsort(-np.abs(p - 0.5), kind="stable")[: int(share * len(pool)) + 1]
            surest = surest[np.maximum(p, 1 - p)[surest] >= confidence]
            given[1 - view][free[surest]] = p[surest] > 0.5
    model = CoTrainedModel(fit(0), fit(1), np.array([0.0, 1.0, 0.0]))
    if both_classes:
        model.combine = fit_logistic(model._views(text[held], metadata[held]), labels[held])
    return model


def _both_views(texts: pa.Array, *fields: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text = np.array([text_features(t.as_py()) for t in texts])
    return text, np.array([metadata_features(*row) for row in zip(*[f.to_pylist() for f in fields], strict=True)])


def _score_batches(docs: DataFrame, cols: list[str], schema: str, finish):
    """Work out both views of every row in Arrow batches; ``finish`` makes the output columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                text, meta = _both_views(*batch.columns[1:5])
                yield pa.RecordBatch.from_arrays([batch.column(0), *finish(batch, text, meta)], names)

    names = [part.split()[0].strip("`") for part in schema.split(", ")]
    return docs.select(*cols).mapInArrow(run, schema)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_labelled: int = 20_000,
                        max_pool: int = 20_000) -> CoTrainedModel | None:
    """Co-train on about ``max_labelled`` labelled documents and a pool of ``max_pool`` others.

    ``labels`` has ``id_col`` and ``quality`` (0 or 1; null rows are ignored).
    Only the sampled documents' features reach the driver.  None if there
    are not both good and bad labelled documents.
    """
    known = labels.where(F.col("quality").isNotNull()).select(F.col(id_col), F.col("quality").cast("int").alias("_q"))
    n_known, n_docs = known.count(), docs.count()
    if not n_known or not n_docs:
        return None
    chosen = known.where(draw(id_col, min(1.0, max_labelled / n_known)))
    drawn = docs.select(id_col, "text", "source", "lang", "n_chars").join(F.broadcast(chosen), id_col, "left").where(
        F.col("_q").isNotNull() | draw(id_col, min(1.0, max_pool / n_docs))
    ).withColumn("_q", F.coalesce("_q", F.lit(-1)))
    id_type = docs.schema[id_col].dataType.simpleString()
    listed = _score_batches(
        drawn, [id_col, "text", "source", "lang", "n_chars", "_q"],
        f"`{id_col}` {id_type}, text array<double>, metadata array<double>, label int",
        lambda batch, text, meta: [pa.array(list(text)), pa.array(list(meta)), batch.column(5)],
    )
    rows = listed.orderBy(F.xxhash64(id_col), "label").toArrow()
    label = rows["label"].to_numpy()
    if not {0, 1} <= set(label.tolist()):
        return None
    text, meta = (np.array(rows[c].combine_chunks().values).reshape(len(label), -1) for c in ("text", "metadata"))
    return co_train(text, meta, label)


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """``id_col, score, kept`` of every document.

    ``docs`` has ``text, source, lang, n_chars``, any of them null.  ``kept``:
    the calibrated probability of good quality reaches ``threshold``.  Without
    labels of both classes nothing can be learnt: score 1, all kept.
    """
    model = train_quality_model(docs, labels, id_col)
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batch: pa.RecordBatch, text: np.ndarray, meta: np.ndarray) -> list[pa.Array]:
        p = np.ones(len(text)) if model is None else model.predict(text, meta)
        return [pa.array(p), pa.array(p >= threshold)]

    return _score_batches(docs, [id_col, "text", "source", "lang", "n_chars"],
                          f"`{id_col}` {id_type}, score double, kept boolean", score)


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """The documents that :func:`classify_quality` keeps, with all their columns."""
    model = train_quality_model(docs, labels, id_col)
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                text, meta = _both_views(*[batch.column(c) for c in ("text", "source", "lang", "n_chars")])
                yield batch.filter(pa.array(model.predict(text, meta) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
