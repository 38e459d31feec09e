"""Token counts of the documents in flat files of token ids without an index.

Files are read in blocks of bytes by separate tasks, each a vectorised search
for the end-of-document id. A prefix scan over the blocks of a file then numbers
the documents and joins those that cross a border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchspark.llm.storage import resolve
from pitchspark.session import cut_lineage


def count_document_tokens(
    spark: SparkSession, paths: str | list[str], end_id: int, id_bytes: int = 2, block_ids: int = 1 << 22
) -> DataFrame:
    """One row per document of the files in ``paths`` (files, folders or patterns): ``file``, ``document`` (its number in the file, from 0), ``start``, ``n_tokens``, ``ended``.

    Ids are little-endian unsigned integers of ``id_bytes`` bytes. ``start`` is
    the position of the document's first id; ``n_tokens`` leaves out the end id.
    Ids behind the last end id are a document that has not ``ended``. An empty
    file has no documents, and bytes behind the last whole id are left out.
    """
    kind = np.dtype(f"<u{id_bytes}")
    listed = spark.read.format("binaryFile").load(paths)
    files = listed.select(F.col("path").alias("file"), F.floor(F.col("length") / id_bytes).alias("size")).where("size > 0")
    blocks = files.select("file", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_ids).cast("long"))).alias("first"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size, first in zip(*(column.to_pylist() for column in batch.columns)):
                system, path = resolve(file)
                with system.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(min(block_ids, size - first) * id_bytes, first * id_bytes), kind)
                ends = np.flatnonzero(ids == end_id) + first
                starts = pa.array([None, *(ends[:-1] + 1).tolist()][: len(ends)], pa.int64())
                border = pa.array([0, len(ends)], pa.int32())
                columns = [pa.ListArray.from_arrays(border, starts), pa.ListArray.from_arrays(border, pa.array(ends, pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([size]), pa.array([first]), *columns], names=["file", "size", "first", "starts", "ends"]
                )

    found = cut_lineage(
        blocks.repartition(F.col("file"), F.col("first")).mapInArrow(search, "file string, size long, first long, starts array<long>, ends array<long>")
    )
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select("file", "first", F.size("ends").alias("count"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "file",
        "first",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("documents_before"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open_since"),
    )
    ended = (
        found.where(F.size("ends") > 0)
        .join(scanned, ["file", "first"])
        .select("file", "documents_before", "open_since", F.posexplode(F.arrays_zip("starts", "ends")).alias("place", "span"))
        .select(
            "file",
            (F.col("documents_before") + F.col("place")).alias("document"),
            F.coalesce("span.starts", "open_since").alias("start"),
            F.col("span.ends").alias("end"),
            F.lit(True).alias("ended"),
        )
    )
    rest = (
        found.groupBy("file", "size")
        .agg(F.sum(F.size("ends")).alias("document"), (F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))), F.lit(-1)) + 1).alias("start"))
        .where(F.col("start") < F.col("size"))
        .select("file", "document", "start", F.col("size").alias("end"), F.lit(False).alias("ended"))
    )
    return ended.union(rest).select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "ended")
