"""Columns computed from Arrow batches of texts, and hashes of the words in a text.

Texts reach Python as UTF-8 bytes. ``bytes.lower()`` changes A-Z only and
``bytes.split()`` splits at space and \\x09-\\x0D only, so both behave the same
for every language and Unicode version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of texts that a task works on at a time; a longer text is worked on alone.
SLICE_BYTES = 4 << 20
#: A bit set with fewer set bits than one in so many is larger than it needs to be.
SPARSE = 256


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as make it no column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8(column: str) -> Column:
    """The text of ``column`` as bytes; null counts as empty."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit("")).cast("binary")


def in_slices(texts: pa.Array, max_bytes: int = 16 << 20) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``max_bytes``, at least one (perhaps empty) run."""
    for start, size in slice_borders(texts, max_bytes):
        yield texts.slice(start, size)


def slice_borders(texts: pa.Array, max_bytes: int) -> list[tuple[int, int]]:
    """The start and the number of texts of each run."""
    runs = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // max_bytes
    starts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist()]
    return [(start, end - start) for start, end in zip(starts, [*starts[1:], len(texts)])]


def small_batches(batches: Iterable[pa.RecordBatch], texts: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, with about SLICE_BYTES of texts (the column of that number) in each batch."""
    for batch in batches:
        for start, size in slice_borders(batch.column(texts), SLICE_BYTES):
            yield batch.slice(start, size)
        # Arrow keeps freed memory, and a Python worker outlives its tasks.
        del batch
        pa.default_memory_pool().release_unused()


def with_computed(
    df: DataFrame,
    text: str,
    function: Callable[..., Sequence[pa.Array]],
    outputs: str,
    inputs: Sequence[Column] = (),
    drop: Iterable[str] = (),
    finish: Callable[[], None] = lambda: None,
) -> DataFrame:
    """``df`` with the columns ``outputs`` (DDL) that ``function`` computes from Arrow arrays: the column ``text`` as UTF-8 bytes, and ``inputs``.

    Every other column passes through, except those in ``drop``. A column of
    ``df`` that has the name of an output is replaced by it. ``finish`` is called
    at the end of each task.
    """
    added = StructType.fromDDL(outputs)
    gone = {name.lower() for name in [*added.names, *drop]}
    kept = [field for field in df.schema.fields if field.name.lower() not in gone]
    names = [field.name for field in kept]
    # A text that is kept as it is goes to Python once.
    texts = next((at for at, field in enumerate(kept) if field.name == text and isinstance(field.dataType, StringType)), None)
    if texts is None:
        texts, inputs = len(kept), [utf8(text), *inputs]
    others = len(kept) + (texts == len(kept))
    # Read by position: the inputs follow the kept columns, whose names they may share.
    source = df.select(
        *[F.col(f"`{name}`") for name in names],
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)],
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, texts):
            arrays = batch.columns
            computed = function(pc.fill_null(arrays[texts].cast(pa.binary()), b""), *arrays[others:])
            yield pa.RecordBatch.from_arrays([*arrays[: len(names)], *computed], names=[*names, *added.names])
            del batch, arrays, computed
        finish()

    return source.mapInArrow(run, StructType([*kept, *added.fields]))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """One hash per window start, of the words that stand at ``offsets`` from it."""
    count = len(hashes) - max(offsets)
    if count <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(count, np.uint64)
    for offset in offsets:
        mixed = (mixed ^ hashes[offset : offset + count]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return mixed


def folded(bits: np.ndarray) -> np.ndarray:
    """A packed bit set, cut in halves that are laid on each other while few bits are set.

    A place in the new set is the old place modulo the new size. At most one bit in SPARSE is set after a fold.
    """
    while len(bits) % 2 == 0 and int(np.bitwise_count(bits).sum()) * SPARSE <= 4 * len(bits):
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    return bits


def key_bit(key: Column, size: int) -> Column:
    """The place of ``key`` in a bit set of ``size`` bits."""
    return F.pmod(F.xxhash64(key), F.lit(size))


def key_bits(df: DataFrame, key: str, size: int) -> np.ndarray:
    """The packed bits of the keys in ``df``: of ``size`` at most, and fewer if there are few keys."""
    words = df.select(key_bit(F.col(key), size).alias("bit")).groupBy((F.col("bit") / 64).cast("long").alias("at"))
    rows = words.agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toPandas()
    packed = np.zeros(size // 64, np.int64)
    packed[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return folded(packed.view(np.uint8))


def is_set(packed: np.ndarray, bits: pa.Array) -> pa.Array:
    """Whether each of ``bits`` is set in ``packed``."""
    bits = bits.to_numpy()
    return pa.array(packed[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1)


def likely_in(other: DataFrame, other_key: str, key: Column, size: int = 1 << 27) -> Column:
    """True where ``key`` is in ``other``, and perhaps for a few more keys. Only the keys go to Python."""
    packed = key_bits(other, other_key, size)
    known = other.sparkSession.sparkContext.broadcast(packed)
    return F.arrow_udf(lambda bits: is_set(known.value, bits), "boolean")(key_bit(key, 8 * len(packed)))


def likely_matches(df: DataFrame, key: str, other: DataFrame, other_key: str, size: int = 1 << 27) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``other``, and perhaps a few more: what a join needs to shuffle.

    A bit set is broadcast, of ``size`` bits at most, whatever the size of ``other``, and of fewer if it has few keys.
    """
    packed = key_bits(other, other_key, size)
    known = df.sparkSession.sparkContext.broadcast(packed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = is_set(known.value, batch.column(batch.num_columns - 1))
            yield batch.filter(hit).select(range(batch.num_columns - 1))

    return df.select("*", key_bit(F.col(key), 8 * len(packed)).alias("bit")).mapInArrow(run, df.schema)
