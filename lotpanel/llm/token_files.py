"""Token files: the ids of a corpus in document order, entropy-coded for parallel reading.

Format: a folder of Parquet files, one row per segment. Segments hold whole documents.

| column | meaning |
|---|---|
| part, segment | order of the segments: file first, then place in the file |
| before | tokens of earlier segments in the same part |
| n_tokens | tokens of the segment |
| doc_ids, doc_tokens | its documents and their lengths, in order |
| symbols | the shared frequency table: gaps between token ids, then shares, zlib-compressed |
| blocks | independent rANS blocks: lane states and read position at each checkpoint, payload, CRC-32 |

Parquet brings what every cluster store can write: files appear only when their task has
committed, so a lost executor leaves nothing half written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotpanel.llm import rans
from lotpanel.llm.tokens import encoder
from lotpanel.llm.workers import map_batches

SEGMENT_TOKENS = 2_000_000
_SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("symbols", pa.binary()),
    ("blocks", pa.list_(pa.struct([("states", pa.binary()), ("positions", pa.list_(pa.int32())),
                                   ("payload", pa.binary()), ("checksum", pa.int64())])))])
SEGMENT_SCHEMA = ("part int, segment int, before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                  "symbols binary, blocks array<struct<states: binary, positions: array<int>, payload: binary, "
                  "checksum: long>>")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 0) -> None:
    """Encode every document of ``docs`` and write token files to the new folder ``path``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. The id ``end``
    closes each document. Documents are stored in ascending doc_id order, a null id first;
    rows that repeat an id stay next to each other. Null and empty texts hold the end id alone.
    An empty table gives a folder without segments. Other columns are not read.

    A task holds one segment (about two million tokens, or one longer document) at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part = encoder(tokenizer), TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        size = segment = before = 0

        def close() -> pa.RecordBatch:
            table, blocks = rans.encode(np.concatenate(held))
            row = {"part": part, "segment": segment, "before": before, "n_tokens": size, "doc_ids": doc_ids,
                   "doc_tokens": [len(ids) for ids in held], "symbols": table.to_bytes(),
                   "blocks": [asdict(block) for block in blocks]}
            return pa.RecordBatch.from_pylist([row], _SEGMENT)

        for batch in batches:
            for documents in code.documents(batch, end):
                for doc_id, ids in documents:
                    doc_ids.append(doc_id)
                    held.append(ids)
                    size += len(ids)
                    if size >= SEGMENT_TOKENS:
                        yield close()
                        doc_ids, held, size, segment, before = [], [], 0, segment + 1, before + size
        if held:
            yield close()

    in_order = docs.select(docs.doc_id.cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(in_order, run, SEGMENT_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: doc_id, start (ids of all documents before it) and ids.

    ids are little-endian unsigned 32-bit integers, the end id included. Segments are decoded
    apart from each other and their checksums verified; a damaged one raises an error.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row per file
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = rans.decode(rans.Frequencies.from_bytes(row["symbols"]),
                                  [rans.Block(**block) for block in row["blocks"]], row["n_tokens"]).astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                begins = ends - row["doc_tokens"]
                for j in range(0, len(ends), 5000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][j:j + 5000], pa.int64()),
                         pa.array(begins[j:j + 5000] + row["before"] + row["part_start"]),
                         pa.array([ids[a:b].tobytes() for a, b in zip(begins[j:j + 5000], ends[j:j + 5000])],
                                  pa.binary())], ["doc_id", "start", "ids"])

    return map_batches(segments.join(F.broadcast(starts), "part"), run, "doc_id long, start long, ids binary")
