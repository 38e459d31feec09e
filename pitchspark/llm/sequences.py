"""Token sequences of equal length in Arrow files, for training that reads them at random.

A file holds record batches of fixed-size lists: ``ids`` and ``mask`` (false
where a sequence is filled up). A local or mounted file opens as a memory map,
and a sequence is then a view of the map, found by its number without a copy.
The columns ``doc_ids`` and ``doc_ends`` name the documents that end in a
sequence and the positions behind their last ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.llm.batches import in_slices, utf8
from pitchspark.llm.storage import new_file, resolve


class SequenceWriter:
    """Cuts a stream of documents into sequences of ``length`` ids and writes them in batches."""

    def __init__(self, sink, length: int, batch_sequences: int, id_type: pa.DataType):
        self.length, self.batch, self.id_type = length, batch_sequences, id_type
        self.schema = pa.schema(
            {
                "ids": pa.list_(id_type, length),
                "mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int]] = []
        self.waiting = self.documents = self.total = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.waiting += len(ids)
        self.total += len(ids)
        self.documents += 1
        self.docs.append((doc_id, self.waiting))
        if self.waiting >= self.length * self.batch:
            self.flush(self.waiting // self.length)

    def flush(self, sequences: int) -> None:
        """Write the first ``sequences`` sequences; what is missing in the last one is filled up."""
        flat = np.concatenate(self.ids)
        size = sequences * self.length
        values = np.zeros(size, self.id_type.to_pandas_dtype())
        values[: len(flat[:size])] = flat[:size]
        ended = [(doc_id, end) for doc_id, end in self.docs if end <= size]
        ends = np.array([end for _, end in ended], np.int64)
        offsets = pa.array(np.searchsorted(ends, np.arange(sequences + 1) * self.length, side="right").astype(np.int32))
        inside = (ends - 1) % self.length + 1
        arrays = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(flat)), self.length),
            pa.ListArray.from_arrays(offsets, pa.array([doc_id for doc_id, _ in ended], pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(inside.astype(np.int32))),
        ]
        self.file.write_batch(pa.RecordBatch.from_arrays(arrays, schema=self.schema))
        self.docs = [(doc_id, end - size) for doc_id, end in self.docs[len(ended) :]]
        self.ids = [flat[size:]]
        self.waiting = len(self.ids[0])

    def close(self) -> None:
        if self.waiting:
            self.flush(-(-self.waiting // self.length))
        self.file.close()


def open_sequences(uri: str) -> pa.ipc.RecordBatchFileReader:
    """A sequence file; local ones are memory maps, so batches and their lists are views of the file."""
    files, path = resolve(uri)
    local = files.type_name == "local"
    return pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))


def sequence(reader: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids (without a copy) and the mask of one sequence. All batches but the last have the first one's size or more."""
    for at in range(reader.num_record_batches):
        batch = reader.get_batch(at)
        if number < batch.num_rows:
            ids, mask = batch.column("ids")[number].values, batch.column("mask")[number].values
            return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)
        number -= batch.num_rows
    raise IndexError("there is no such sequence")


def write_sequences(
    docs: DataFrame,
    encode: Callable[[pa.Array], pa.ListArray],
    folder: str,
    end_id: int,
    vocabulary_size: int,
    text: str = "text",
    doc_id: str = "doc_id",
    length: int = 2048,
    batch_sequences: int = 256,
) -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, in ascending ``doc_id`` order; return the table of files.

    ``encode`` turns an array of UTF-8 texts into lists of ids. Each task sorts
    and writes one range of ids to its own file in ``folder``, so no order or
    count passes through one task. The returned table (``file``, ``first_id``,
    ``documents``, ``tokens``) is stored beside the files and lists those that
    count; a file left by a lost task is not in it.

    A null or empty text gives the end id alone, a document without an id comes
    first, and documents with equal ids stay together in any order. An empty
    table gives no file. Only the id and the text are read.
    """
    id_type = pa.uint16() if vocabulary_size <= 1 << 16 else pa.int32()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, first = None, None
        for batch in batches:
            owners = iter(batch.column(0).to_pylist())
            for part in in_slices(batch.column(1)):
                lists = encode(part)
                values, borders = lists.values.to_numpy().astype(id_type.to_pandas_dtype()), lists.offsets.to_numpy()
                for start, end in zip(borders, borders[1:]):
                    owner = next(owners)
                    if writer is None:
                        sink, uri = new_file(folder, ".arrow")
                        writer, first = SequenceWriter(sink, length, batch_sequences, id_type), owner
                    writer.add(owner, np.append(values[start:end], values.dtype.type(end_id)))
        if writer is not None:
            writer.close()
            sink.close()
            row = [[uri], [first], [writer.documents], [writer.total]]
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names=["file", "first_id", "documents", "tokens"])

    files = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), utf8(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "file string, first_id long, documents long, tokens long")
    )
    files.write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document of written sequence files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit
    integers. Files are read by separate tasks, one batch at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                reader, crc, count, start = open_sequences(uri), 0, 0, before
                for number in range(reader.num_record_batches):
                    stored = reader.get_batch(number)
                    ids = stored.column("ids").flatten().to_numpy().astype("<u4")
                    ids = ids[: stored.column("mask").flatten().true_count]
                    per_sequence = np.repeat(np.arange(stored.num_rows), np.diff(stored.column("doc_ends").offsets.to_numpy()))
                    ends = stored.column("doc_ends").flatten().to_numpy() + per_sequence * stored.schema.field("ids").type.list_size
                    rows, at = [], 0
                    for end in ends.tolist():
                        count += end - at
                        rows.append((start, count, zlib.crc32(ids[at:end], crc)))
                        start, count, crc, at = start + count, 0, 0, end
                    crc, count = zlib.crc32(ids[at:], crc), count + len(ids) - at
                    columns = zip(*rows) if rows else ([], [], [])
                    arrays = [stored.column("doc_ids").flatten(), *(pa.array(values, pa.int64()) for values in columns)]
                    yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    order = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("before"))
    return placed.repartition("file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
