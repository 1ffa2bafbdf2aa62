"""Sets of word shingles as 64-bit hashes, a whole batch of texts at a time."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
_ODD = np.random.default_rng(5).integers(1, 1 << 62, 128, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number (a 64-bit finaliser)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct hashes of each text's shingles, sorted.

    Words are what white space (ASCII) separates, A-Z made small. A text of fewer than
    ``width`` words has its whole sequence as one shingle; one without words has none.
    """
    if not len(texts):
        return []
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    of_text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    words = coded.dictionary.to_pylist()
    if "" in words:  # white space at the ends of a text
        real = codes != words.index("")
        codes, of_text = codes[real], of_text[real]
    digests = b"".join(hashlib.blake2b(w.encode(), digest_size=8).digest() for w in words)
    word = np.frombuffer(digests, "<u8")[codes]
    counts = np.bincount(of_text, minlength=len(lists))
    starts = np.cumsum(counts) - counts
    padded = np.concatenate([word, np.zeros(width, np.uint64)])
    hashes = sum((padded[j : len(word) + j] * _ODD[j] for j in range(width)), np.zeros(len(word), np.uint64))
    hashes = mixed(hashes)
    out = []
    for start, n in zip(starts.tolist(), counts.tolist()):
        if n >= width:
            out.append(np.unique(hashes[start : start + n - width + 1]))
        elif n:
            whole = np.add.reduceat(word[start : start + n] * _ODD[:n], [0])
            out.append(mixed(whole + _ODD[width + n]))  # tells a short text from the start of a longer one
        else:
            out.append(np.zeros(0, np.uint64))
    return out
