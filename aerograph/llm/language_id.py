"""Language identification with string kernels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.llm.sampling import sample_per_class

SLOTS = 1 << 14
ORDERS = (1, 2, 3, 4)
UNKNOWN = "und"
_BATCH = 256
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def mark_ngrams(text: str, row: np.ndarray) -> None:
    """Set ``row`` to 1 at the slot of every character n-gram that stands in the whole text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    shift = np.uint32(32 - SLOTS.bit_length() + 1)
    mixed = np.zeros(len(chars), np.uint32)
    for order in ORDERS:
        if len(chars) < order:
            break
        mixed = mixed[: len(chars) - order + 1] * _MULTIPLIERS[1] + chars[order - 1:] * _MULTIPLIERS[0]
        row[(mixed ^ (mixed >> np.uint32(15))) * _MULTIPLIERS[2] >> shift] = 1


def has_letter(text: str | None) -> bool:
    """Whether a text holds any letter of any script."""
    return any(map(str.isalpha, text or ""))


@dataclass
class KernelModel:
    """Languages and, per n-gram slot, its weight for each of them."""

    languages: list[str]
    weights: np.ndarray

    def score(self, present: np.ndarray) -> np.ndarray:
        """Regression values (about 1 for the right language, 0 for others) of presence rows."""
        return (present @ self.weights) / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


def fit_kernel_model(present: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> KernelModel:
    """One-versus-rest kernel ridge regression on Nyström features.

    The kernel of two texts is the number of n-grams that both hold, over the
    root of the product of their own numbers.  Landmarks are taken from the
    languages in turn.  As the kernel is a product of presence rows, the
    landmarks and the regression fold into one weight per slot and language.
    """
    languages = sorted(set(labels))
    classes = np.array([languages.index(x) for x in labels])
    scaled = present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
    turn = np.empty(len(classes), np.int64)
    for c in range(len(languages)):
        turn[classes == c] = np.arange((classes == c).sum())
    chosen = scaled[np.argsort(turn, kind="stable")[:landmarks]]
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    strong = values > 1e-6 * values[-1]
    half = vectors[:, strong] / np.sqrt(values[strong])
    features = scaled @ chosen.T @ half
    weight = 1 / np.bincount(classes)[classes]
    gram = (features * weight[:, None]).T @ features + ridge * np.eye(features.shape[1])
    target = np.eye(len(languages))[classes]
    solved = np.linalg.solve(gram, (features * weight[:, None]).T @ target)
    return KernelModel(languages, (chosen.T @ half @ solved).astype(np.float32))


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         per_language: int = 400, landmarks: int = 256, ridge: float = 1e-3) -> KernelModel | None:
    """Fit on about ``per_language`` whole texts of each language; None without any labelled text.

    Only the sampled texts' n-gram bits (2 KB each) reach the driver.
    """
    labelled = docs.select(id_col, text_col, lang_col).where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sample = sample_per_class(labelled, id_col, lang_col, per_language)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for text in batch.column(0):
                row = np.zeros(SLOTS, np.uint8)
                mark_ngrams(text.as_py(), row)
                bits.append(np.packbits(row).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(bits, pa.binary())], ["lang", "bits"])

    rows = sample.select(text_col, F.col(lang_col).cast("string")).mapInArrow(pack, "lang string, bits binary").collect()
    if not rows:
        return None
    rows.sort()
    present = np.stack([np.unpackbits(np.frombuffer(r.bits, np.uint8)) for r in rows]).astype(np.float32)
    return fit_kernel_model(present, [r.lang for r in rows], landmarks, ridge)


def predict_language(docs: DataFrame, model: KernelModel | None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` of every whole text.

    Texts are scored in batches by one matrix product.  ``score`` is the
    winning regression value, cut to 0..1.  A null text, one without letters,
    or any text without a model is ``und`` with score 0.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                names, scores = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
                if model is not None:
                    present, known = np.zeros((part.num_rows, SLOTS), np.float32), []
                    for i, text in enumerate(part.column(1).to_pylist()):
                        if has_letter(text):
                            mark_ngrams(text, present[i])
                            known.append(i)
                    values = model.score(present)
                    best = values.argmax(1)
                    for i in known:
                        names[i], scores[i] = model.languages[best[i]], min(max(float(values[i, best[i]]), 0.0), 1.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores)], [id_col, "lang_pred", "score"]
                )

    return docs.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {id_type}, lang_pred string, score double")


def is_held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold kept for testing."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Learn from the documents outside the held-out fold and predict all of them.

    ``id_col, held_out, lang_pred, score``; see :func:`predict_language`.
    """
    held_out = is_held_out(id_col)
    model = train_language_model(docs.where(~held_out), id_col, text_col, lang_col)
    return predict_language(docs, model, id_col, text_col).select(
        id_col, held_out.alias("held_out"), "lang_pred", "score"
    )
