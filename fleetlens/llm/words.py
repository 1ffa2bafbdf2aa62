"""Words of whole batches of texts as numbers, for work that looks at each distinct word once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.shingles import mixed

#: ASCII letters, digits and every byte beyond ASCII belong to words; A-Z are made small
WORD_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower() if chr(b).isalnum() else " ") for b in range(256))
_ODD = np.random.default_rng(7).integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Words:
    """``codes`` are places in ``distinct``; text i has the codes from starts[i] to starts[i + 1]."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """The longest runs of ASCII letters, digits and non-ASCII characters; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    if not len(texts):
        return Words(pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(1, np.int64))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    plain = bytes(memoryview(data)[offsets[0] : offsets[-1]] if data else b"").translate(WORD_BYTES)
    texts = pa.StringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(plain))
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:  # white space at the ends of a text
        real = codes != blank
        counts = np.bincount(np.repeat(np.arange(len(lists)), counts)[real], minlength=len(lists))
        codes = codes[real]
    return Words(coded.dictionary, codes, np.concatenate([[0], np.cumsum(counts)]))


def word_hashes(words: pa.Array, prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """A 64-bit hash of each word and, in further columns, of its first bytes; 0 where the word
    is no longer than that."""
    out = np.zeros((len(words), 1 + len(prefixes)), np.uint64)
    if not len(words):
        return out
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64) if data else np.zeros(0, np.uint64)
    starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _ODD[place % 256], dtype=np.uint64)])
    out[:, 0] = mixed(sums[starts + sizes] - sums[starts])
    for i, n in enumerate(prefixes, 1):
        longer = sizes > n
        out[longer, i] = mixed(sums[starts[longer] + n] - sums[starts[longer]] + np.uint64(n))
    return out
