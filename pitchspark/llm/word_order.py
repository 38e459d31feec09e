"""How likely the words of a text follow each other, by classes of words.

Short words, which hold sentences together, are told apart, and longer ones share
classes by their endings. Spark counts which class follows which over all
documents. With a fixed number of classes the modified Kneser-Ney chances of all
pairs fit in one small matrix, however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.llm.batches import MULTIPLIER, small_batches, utf8
from pitchspark.llm.chunks import distinct_chunks

#: Classes of a language; 0 stands before a text's first word.
CLASSES = 512
#: Bytes of the longest words that are told apart as a whole, and of the endings of others.
WHOLE, ENDING = 6, 3
#: Languages whose pairs a task counts at a time.
OPEN_LANGUAGES = 16


def classes_of(words: list[bytes]) -> np.ndarray:
    """The class of each word, from a hash of its last bytes."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes) + WHOLE
    codes = np.frombuffer(bytes(WHOLE) + b"".join(words), np.uint8).astype(np.uint64)
    compared = np.where(sizes > WHOLE, ENDING, sizes)
    key = (sizes > WHOLE).astype(np.uint64)
    for back in range(1, WHOLE + 1):
        key = key << np.uint64(8) | np.where(back <= compared, codes[ends - back], np.uint64(0))
    return 1 + ((key * MULTIPLIER >> np.uint64(33)) % np.uint64(CLASSES - 1)).astype(np.int64)


def half_of(text: bytes) -> int:
    """Texts are dealt into two halves, and each is judged by the other one, so no text or copy makes its own words likely."""
    return xxhash.xxh3_64_intdigest(text) & 1


def pairs_of(classes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The number of each word's pair of classes, its own and the one before it, in texts between ``borders``."""
    before = np.append(0, classes[:-1])[: len(classes)]
    before[borders[:-1][np.diff(borders) > 0]] = 0
    return before * CLASSES + classes


def discounted(counts: np.ndarray, lower: np.ndarray | float) -> np.ndarray:
    """Chances along the last axis: counts less their modified Kneser-Ney discounts, and what those leave shared out like ``lower``."""
    seen = [float((counts == times).sum()) for times in (1, 2, 3, 4)]
    once = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.0
    cuts = [max(0.0, k - (k + 1) * once * seen[k] / seen[k - 1]) if seen[k - 1] and once else 0.5 * k for k in (1, 2, 3)]
    cut = np.minimum(np.choose(np.minimum(counts, 3), [0.0, *cuts]), counts)
    total = counts.sum(axis=-1, keepdims=True)
    return np.where(total > 0, (counts - cut + cut.sum(axis=-1, keepdims=True) * lower) / np.maximum(total, 1), lower)


def chances(counts: np.ndarray) -> np.ndarray:
    """The chance of each class after each class. The lower order counts the different classes before a class; none comes before 0."""
    after = counts[:, 1:]
    lower = discounted((after > 0).sum(axis=0), 1.0 / (CLASSES - 1))
    return np.hstack([np.zeros((len(counts), 1)), discounted(after, lower)])


@dataclass
class WordOrder:
    """The loss of each pair of classes for texts of either half, and the usual loss per word."""

    losses: np.ndarray
    usual: float

    @classmethod
    def of(cls, counts: np.ndarray) -> WordOrder:
        with np.errstate(divide="ignore"):
            losses = -np.log(np.stack([chances(half) for half in counts[::-1]])).astype(np.float32)
        met = counts > 0
        return cls(losses.reshape(2, -1), float((losses[met] * counts[met]).sum() / max(1, counts.sum())))


def fit_word_order(docs: DataFrame, text: str, language: str) -> dict[str, WordOrder]:
    """A model for each language, from all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}

        def result(name: str) -> pa.RecordBatch:
            counts = tables.pop(name)
            pair = np.flatnonzero(counts)
            return pa.RecordBatch.from_arrays([pa.array([name] * len(pair), pa.string()), pa.array(pair.astype(np.int32)), pa.array(counts[pair])], names=["language", "pair", "count"])

        for batch in small_batches(batches, 1):
            names = np.array(batch.column(0).to_pylist(), object)
            for name in set(names):
                values = batch.column(1).take(pa.array(np.flatnonzero(names == name)))
                borders, numbers, distinct = distinct_chunks(values)
                classes = classes_of(distinct)[numbers]
                filled = np.array([word != b"" for word in distinct], bool)[numbers]  # an empty text is split into one empty word
                half = np.repeat([half_of(value) for value in values.to_pylist()], np.diff(borders))
                if name not in tables:
                    if len(tables) >= OPEN_LANGUAGES:
                        yield result(next(iter(tables)))
                    tables[name] = np.zeros(2 * CLASSES * CLASSES, np.int64)
                tables[name] += np.bincount((half * CLASSES * CLASSES + pairs_of(classes, borders))[filled], minlength=len(tables[name]))
        for name in list(tables):
            yield result(name)

    source = docs.select(F.coalesce(F.col(f"`{language}`").cast("string"), F.lit("")), utf8(text))
    rows = source.mapInArrow(run, "language string, pair int, count long").groupBy("language", "pair").agg(F.sum("count").alias("count")).toArrow()
    models = {}
    for name in pc.unique(rows["language"]).to_pylist():
        own = rows.filter(pc.equal(rows["language"], name))
        counts = np.zeros(2 * CLASSES * CLASSES, np.int64)
        counts[own["pair"].to_numpy()] = own["count"].to_numpy()
        models[name] = WordOrder.of(counts.reshape(2, CLASSES, CLASSES))
    return models
