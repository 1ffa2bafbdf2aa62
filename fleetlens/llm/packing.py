"""Pack token sequences for training so that attention costs are balanced.

Documents are cut into pieces of at most one sequence. Pieces are placed longest first, each
into the cheapest sequence with room for it, where a piece of n tokens costs ``n + n² / scale``:
the linear part of a transformer step plus attention within the piece. A group's sequences
hold exactly its tokens: all but the last few are full, and those have lengths that are powers
of two, which need no padding either. When no sequence has room, the piece is cut to fill the
roomiest one.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import slices
from fleetlens.llm.token_codec import load_codec

GROUP_TOKENS = 4_000_000
#: Text encoded at a time; its words, their ids and where they stand take some thirty times as much.
SLICE_BYTES = 2_000_000


def sequence_sizes(total: int, capacity: int) -> list[int]:
    """Full sequences, then the powers of two that make up the rest."""
    rest = total % capacity
    return [capacity] * (total // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(lengths: list[int], capacity: int, quadratic_scale: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every token once."""
    rooms = sequence_sizes(sum(lengths), capacity)
    used = [0] * len(rooms)
    out, pieces = [], []
    full = 0
    for d, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            out.append((d, start, capacity, full, 0))
            full += 1
        if n % capacity:
            pieces.append((-(n % capacity), d, n - n % capacity))
    heapq.heapify(pieces)
    # open sequences by room left, each heap cheapest first, and the cheapest cost of each
    by_room: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    cheapest = np.full(capacity + 1, np.inf)

    def open_again(cost: float, s: int) -> None:
        room = rooms[s] - used[s]
        if room:
            heapq.heappush(by_room[room], (cost, s))
            cheapest[room] = by_room[room][0][0]

    for s in range(full, len(rooms)):
        open_again(0.0, s)
    while pieces:
        length, d, start = heapq.heappop(pieces)
        length = -length
        room = length + int(cheapest[length:].argmin())
        if not by_room[room]:  # none has room for the whole piece
            room = int(np.flatnonzero(np.isfinite(cheapest))[-1])
            heapq.heappush(pieces, (room - length, d, start + room))
            length = room
        cost, s = heapq.heappop(by_room[room])
        cheapest[room] = by_room[room][0][0] if by_room[room] else np.inf
        out.append((d, start, length, s, used[s]))
        used[s] += length
        open_again(cost + length + length * length / quadratic_scale, s)
    return out


def pack_documents(
    docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int = 1024, quadratic_scale: float = 512.0
) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each with ``end_id`` and pack them.

    Per piece: doc_id, start (the document's ids before it), length, ids_crc32 (of its ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset.

    Every task packs the documents it reads in groups of about ``GROUP_TOKENS`` tokens, so
    nothing is shuffled and memory is bounded; only a group's last few sequences are short.
    Null texts count as empty and give the end id alone. Repeated doc_ids are packed as
    separate documents, null ones too. An empty table gives no pieces.
    """
    schema = (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        from pyspark import TaskContext

        codec = load_codec(vocabulary_path)
        next_id = TaskContext.get().partitionId() << 40
        keys: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def packed():
            nonlocal next_id
            lengths = [len(x) // 4 for x in ids]
            pieces = pack(lengths, capacity, quadratic_scale)
            columns = [
                [keys[d] for d, *_ in pieces],
                [p[1] for p in pieces],
                [p[2] for p in pieces],
                [zlib.crc32(memoryview(ids[d])[4 * a : 4 * (a + n)]) for d, a, n, *_ in pieces],
                [lengths[d] for d, *_ in pieces],
                [next_id + p[3] for p in pieces],
                [p[4] for p in pieces],
            ]
            next_id += len(sequence_sizes(sum(lengths), capacity))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        for batch in slices(batches, "text", SLICE_BYTES):
            new = [x + end for x in codec.encode(batch.column("text"))]
            keys += batch.column("doc_id").to_pylist()
            ids += new
            held += sum(map(len, new)) // 4
            if held >= GROUP_TOKENS:
                yield packed()
                keys, ids, held = [], [], 0
        if keys:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
