"""Token ids as framed binary records with a separate offset index.

A shard is a sequence of records::

    length of the payload   unsigned 64 bits
    masked checksum of those eight bytes   unsigned 32 bits
    payload: flags (1: the key is null; 2: ids take 32 bits, else 16), key (signed 64 bits), ids
    masked checksum of the payload   unsigned 32 bits

All numbers are little-endian. A checksum is masked so that the checksum of data that itself
holds checksums stays meaningful. Beside every shard lies an index of the byte offset of each
record and the shard's end, as unsigned 64 bits, from which a training job reads records in
shuffled order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import slices
from fleetlens.llm.storage import locate, new_file
from fleetlens.llm.token_codec import load_codec

HEAD = struct.Struct("<QI")
KEY = struct.Struct("<Bq")
TAIL = struct.Struct("<I")
KEY_IS_NULL, WIDE_IDS = 1, 2
READ_BYTES = 4 << 20


def masked_checksum(data: bytes) -> int:
    c = zlib.crc32(data)
    return ((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int | None, ids: np.ndarray) -> bytes:
    wide = len(ids) > 0 and int(ids.max()) > 0xFFFF
    flags = KEY_IS_NULL * (key is None) | WIDE_IDS * wide
    payload = KEY.pack(flags, key or 0) + ids.astype("<u4" if wide else "<u2").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + TAIL.pack(masked_checksum(length)) + payload + TAIL.pack(masked_checksum(payload))


def read_record(stream) -> tuple[int | None, np.ndarray] | None:
    """The next record as (key, ids), or None at the end; damaged data raises ValueError."""
    head = stream.read(HEAD.size)
    if not head:
        return None
    if len(head) < HEAD.size or masked_checksum(head[:8]) != HEAD.unpack(head)[1]:
        raise ValueError("damaged record length")
    payload = stream.read(HEAD.unpack(head)[0])
    tail = stream.read(TAIL.size)
    if len(tail) < TAIL.size or masked_checksum(payload) != TAIL.unpack(tail)[0]:
        raise ValueError("damaged record payload")
    flags, key = KEY.unpack_from(payload)
    ids = np.frombuffer(payload, "<u4" if flags & WIDE_IDS else "<u2", offset=KEY.size)
    return None if flags & KEY_IS_NULL else key, ids


def read_at(shard: str, places: list[int]) -> Iterator[tuple[int | None, np.ndarray]]:
    """The records at ``places`` of a shard, in the order asked for, by way of its index."""
    store, path = locate(shard)
    with store.open_input_file(f"{path}.index") as index, store.open_input_file(path) as data:
        for place in places:
            index.seek(8 * place)
            data.seek(struct.unpack("<Q", index.read(8))[0])
            yield read_record(data)


def write(docs: DataFrame, vocabulary_path: str, folder: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write the records in ascending doc_id order.

    Returns the manifest, one row per shard in that order: shard, path, n_records, n_tokens.
    Evaluate it once and keep it: it names the files written. Null texts count as empty and
    give a record of the end id alone. Rows with equal doc_id keep a record each, ordered by
    text; null doc_ids come first. An empty table writes nothing.
    """

    def run(batches):
        from pyspark import TaskContext

        codec = load_codec(vocabulary_path)
        end = np.array([end_id], "<u4")
        offsets, n_tokens, path = [0], 0, None
        for batch in slices(batches, "text"):
            if path is None:
                opened = new_file(folder, ".records")
                path, out = opened.__enter__()
            for key, ids in zip(batch.column("doc_id").to_pylist(), codec.encode(batch.column("text"))):
                record = frame(key, np.concatenate([np.frombuffer(ids, "<u4"), end]))
                out.write(record)
                offsets.append(offsets[-1] + len(record))
                n_tokens += len(ids) // 4 + 1
        if path is None:
            return
        opened.__exit__(None, None, None)
        store, at = locate(path)
        with store.open_output_stream(f"{at}.index") as index:
            index.write(np.array(offsets, "<u8").tobytes())
        shard = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict(
            {"shard": [shard], "path": [path], "n_records": [len(offsets) - 1], "n_tokens": [n_tokens]}
        )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        run, "shard long, path string, n_records long, n_tokens long"
    )


def read_digests(manifest: DataFrame) -> DataFrame:
    """Per record of the shards in ``manifest``: doc_id, start (ids of all records before it),
    n_tokens and the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    # one row per shard: a window over them all stays small whatever the shards hold
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, at = locate(path)
                rows: list[tuple] = []
                with store.open_input_stream(at, buffer_size=READ_BYTES) as data:
                    while (record := read_record(data)) is not None:
                        key, ids = record
                        rows.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield digest_batch(rows)
                            rows = []
                if rows:
                    yield digest_batch(rows)

    n = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(4 * n, "path").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def write_and_read(spark: SparkSession, docs: DataFrame, vocabulary_path: str, folder: str, end_id: int) -> DataFrame:
    """Write all of ``docs`` to shards under ``folder`` and digest what the files hold."""
    write(docs, vocabulary_path, f"{folder}/shards", end_id).write.parquet(f"{folder}/manifest")
    return read_digests(spark.read.parquet(f"{folder}/manifest"))
