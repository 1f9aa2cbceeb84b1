"""Language identification with error-correcting output codes.

Every language has a codeword.  One binary classifier per code bit scores a text by
its letter trigrams, and the codeword that fits all scores with the least loss
names the language, so single classifiers may err.  The classifiers are naive Bayes
models: their weights follow from trigram counts that Spark gathers over all
labelled texts, in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_table
from martworks.llm.word_hashes import blocks, mixed, text_bytes

FEATURES = 1 << 16
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6

_LOWER = np.full(256, 32, np.uint32)
for _x in range(256):
    if _x > 127 or chr(_x).isalpha():
        _LOWER[_x] = ord(chr(_x).lower()) if _x < 128 else _x


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # bits x features


def codewords(languages: int) -> np.ndarray:
    """All ways to split up to five languages in two; for more, 48 drawn splits."""
    if languages < 2:
        return np.ones((languages, 1), np.int8)
    if languages <= 5:
        return np.array([s for s in product((1, -1), repeat=languages) if s[0] == 1 and -1 in s], np.int8).T
    draws = mixed(np.arange(1, languages + 1, dtype=np.uint64))
    return np.where((draws[:, None] >> np.arange(8, 56, dtype=np.uint64)) & np.uint64(1), 1, -1).astype(np.int8)


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature of every letter byte with its two neighbours, and each text's offsets among them."""
    data, bounds = text_bytes(column)
    here = _LOWER[data]
    before, after = np.roll(here, 1), np.roll(here, -1)
    some = np.diff(bounds) > 0
    before[bounds[:-1][some]] = 32
    after[bounds[1:][some] - 1] = 32
    at = np.flatnonzero(here != 32)
    code = (before[at] << np.uint32(16)) | (here[at] << np.uint32(8)) | after[at]
    return (code * np.uint32(2654435761)) >> np.uint32(16), np.searchsorted(at, bounds)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for block in blocks(batches):
        features, offsets = trigrams(block.column("text"))
        for row, name in enumerate(block.column("lang").to_pylist()):
            own = counts.setdefault(name, np.zeros(FEATURES, np.int64))
            part = features[offsets[row] : offsets[row + 1]]
            if len(part) > FEATURES // 16:
                own += np.bincount(part, minlength=FEATURES)
            else:
                np.add.at(own, part, 1)
    for name, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(own[used])], names=["lang", "feature", "n"]
        )


def train(labelled: DataFrame, *, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from all rows with a text and a language.  The driver gets at most ``FEATURES`` counts a language."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    shares = np.full((len(languages), FEATURES), 0.5)
    shares[np.searchsorted(languages, table["lang"].to_numpy(str)) if languages else [], table["feature"].to_numpy(int)] += table["n"].to_numpy(float)
    shares /= shares.sum(axis=1, keepdims=True)
    words = codewords(len(languages))
    weights = np.zeros((words.shape[1] if languages else 0, FEATURES), np.float32)
    for bit in range(len(weights)):
        for side in (1, -1):
            if (words[:, bit] == side).any():
                weights[bit] += side * np.log(shares[words[:, bit] == side].mean(axis=0))
    return LanguageModel(languages, words, weights)


def _predict(model: LanguageModel):
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            features, offsets = trigrams(block.column("text"))
            counts = np.diff(offsets)
            full = np.flatnonzero(counts)
            margins = np.zeros((block.num_rows, len(model.weights)))
            for bit, weights in enumerate(model.weights):
                if len(full):
                    margins[full, bit] = np.add.reduceat(weights[features], offsets[:-1][full], dtype=np.float64) / np.sqrt(counts[full])
            loss = np.logaddexp(0, -margins[:, None, :] * model.codewords[None, :, :]).sum(axis=2)
            fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
            score = fit.max(axis=1) / fit.sum(axis=1)
            names = pa.array(model.languages).take(pa.array(loss.argmin(axis=1)))
            others = [n for n in block.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(block.column(n) for n in others), names, pa.array(score)], names=[*others, "lang_pred", "score"])

    return predict


def identify(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every
    text if the model knows no language.  ``ambiguous`` marks texts where the nearest
    codeword has less than ``AMBIGUOUS_BELOW`` of the fit of all.
    """
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col), lettered.alias("lettered"), F.col(text_col).alias("text"))
    if model.languages:
        id_type = docs.schema[id_col].dataType.simpleString()
        rows = rows.mapInArrow(_predict(model), f"`{id_col}` {id_type}, lettered boolean, lang_pred string, score double")
    else:
        rows = rows.select(id_col, F.lit(False).alias("lettered"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.select(
        id_col,
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
        (~F.col("lettered") | (F.col("score") < AMBIGUOUS_BELOW)).alias("ambiguous"),
    )


def held_out(key: Column, folds: int) -> Column:
    """Marks the rows kept from training: those whose key's CRC-32 leaves 2 when divided by ``folds``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 2, F.lit(False))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from three quarters of a corpus and predict that of every document."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"), 4)))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score", "ambiguous")
