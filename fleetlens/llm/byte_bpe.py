"""Byte-level BPE by replaying merges over a whole batch of words.

The distinct words of a batch form a small corpus. An inverted index maps every mergeable
pair of neighbours to the positions where it stands; merges are taken in rank order, and each
one touches only its positions and their neighbours. Decoding is a look-up per id.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.chunk_codec import SPLIT_PATTERN, ChunkCodec
from fleetlens.llm.common import slices

#: Text whose new words are merged together; more words a pass cost less each.
CORPUS_BYTES = 16_000_000


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and a number."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines.splitlines() if line.strip())}


class MergeTable:
    """Which two neighbouring tokens form a token, as sorted keys for whole-array look-ups.

    Every byte must be a token. Ids are the ranks.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values(), default=0) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self._keys = np.array([*sorted(pairs), np.iinfo(np.int64).max], np.int64)
        self._ranks = np.array([*(pairs[k] for k in sorted(pairs)), -1], np.int64)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair forms, -1 for none; an id of -1 is the end of a word."""
        keys = left * self.size + right
        at = np.searchsorted(self._keys, keys)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._ranks[at], -1)


def replay_merges(words: list[bytes], table: MergeTable) -> list[bytes]:
    """Little-endian unsigned 32-bit ids of each word.

    Equal to merging, word by word, the lowest-ranked pair first and the leftmost of equals:
    words don't touch each other, so one pass over the ranks serves them all. A rank's turn
    merges one place in each word; further places in the same word wait for the next turn,
    because a merge can create a pair of lower rank, which then comes first.
    """
    if not words:
        return []
    ends = np.cumsum([len(w) + 1 for w in words])
    tokens = table.of_byte[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
    tokens[ends - 1] = -1
    n = len(tokens)
    word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    #: the rank of the pair that starts at each place, -1 for none
    pair = np.append(table.ranks_of(tokens[:-1], tokens[1:]), -1)
    order = np.argsort(pair, kind="stable")
    order = order[np.searchsorted(pair[order], 0) :]
    starts = np.flatnonzero(np.diff(pair[order], prepend=-1))
    #: the inverted index, and the ranks that have an entry
    places = {int(pair[at[0]]): at.tolist() for at in np.split(order, starts[1:]) if len(at)}
    ahead = list(places)
    heapq.heapify(ahead)
    while ahead:
        rank = heapq.heappop(ahead)
        at = np.unique(places.pop(rank))
        at = at[pair[at] == rank]
        if not len(at):
            continue
        first = np.diff(word[at], prepend=-1) != 0
        if not first.all():
            places[rank] = at[~first].tolist()
            heapq.heappush(ahead, rank)
            at = at[first]
        swallowed = after[at]
        follower = after[swallowed]
        tokens[at] = rank
        tokens[swallowed] = -2
        pair[swallowed] = -1
        after[at] = follower
        before[follower] = at
        left = before[at]
        left = left[left >= 0]
        pair[at] = table.ranks_of(tokens[at], tokens[follower])
        pair[left] = table.ranks_of(tokens[left], tokens[after[left]])
        changed = np.concatenate([at, left])
        changed = changed[pair[changed] >= 0]
        for r, i in zip(pair[changed].tolist(), changed.tolist()):
            if r in places:
                places[r].append(i)
            else:
                places[r] = [i]
                heapq.heappush(ahead, r)
    kept = tokens >= 0
    sizes = np.bincount(word[kept], minlength=len(words)) * 4
    ids, ends = tokens[kept].astype("<u4").tobytes(), np.cumsum(sizes).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        import regex

        self._table = MergeTable(ranks)
        self._split = regex.compile(split_pattern).findall
        self._bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._codec = ChunkCodec(self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        parts = [[p.encode("utf-8") for p in self._split(piece)] for piece in pieces]
        words = list(dict.fromkeys(p for piece in parts for p in piece))
        ids = dict(zip(words, replay_merges(words, self._table)))
        return [b"".join(map(ids.__getitem__, piece)) for piece in parts]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        return self._codec.encode(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(ranks_path: str) -> ByteBpe:
    with open(ranks_path, "rb") as f:
        return ByteBpe(parse_ranks(f.read()))


def encode_and_decode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every text and the bytes they decode to: (key, ids binary, decoded binary).

    ``ranks_path`` is a file every executor has. A null text counts as empty, and an empty
    text has no ids. Each row stands alone: repeated keys and null keys are kept as they are.
    """
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, ids binary, decoded binary"

    def run(batches):
        bpe = load(ranks_path)
        for batch in slices(batches, text, CORPUS_BYTES):
            ids = bpe.encode(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())],
                [key, "ids", "decoded"],
            )

    return docs.select(key, text).mapInArrow(run, schema)


def digests(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of ids and the SHA-256 of the ids and of the decoded bytes."""
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches):
        bpe = load(ranks_path)
        for batch in slices(batches, text, CORPUS_BYTES):
            ids = bpe.encode(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids]),
                ],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(key, text).mapInArrow(run, schema)
