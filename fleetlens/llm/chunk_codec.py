"""Byte-level BPE of whole texts at the speed of look-ups.

The split pattern of these vocabularies never lets a token run past a space that follows a
non-blank character. A text can therefore be cut at those spaces, each distinct piece encoded
once, and the ids of the pieces strung together: the result equals encoding the text in one
go.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space before a space or at either end: such texts need ``pieces_of``.
BLANK_EDGE = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}](?: |$)|^(?: |$)"


def pieces_of(text: str) -> list[str]:
    """Cut a text before every space that follows a non-blank character."""
    out: list[str] = []
    is_open = False
    for chunk in text.split(" "):
        if is_open:
            out[-1] += " " + chunk
        else:
            out.append(" " + chunk if out else chunk)
        is_open = not out[-1] or out[-1][-1].isspace()
    return out


class ChunkCodec:
    """Encodes texts with ``encode_pieces``, which maps a list of distinct pieces of text to
    the little-endian unsigned 32-bit ids of each.

    Between calls only pieces that stood more than once among the texts of a call are remembered:
    most others never come again, and they would take most of the memory. At most about
    ``max_pieces`` are held; then the memory starts afresh.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], max_pieces: int = 200_000):
        self._encode_pieces = encode_pieces
        self._max_pieces = max_pieces
        self._known: dict[str, bytes] = {}

    def _ids(self, pieces: list[str], counts: list[int]) -> list[bytes]:
        """The ids of distinct ``pieces``, each of which stands ``counts`` times among the texts."""
        found = list(map(self._known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._encode_pieces([pieces[i] for i in new])):
            found[i] = ids
            if counts[i] > 1:
                self._known[pieces[i]] = ids
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        if len(self._known) > self._max_pieces:
            self._known.clear()
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, BLANK_EDGE)
        plain = iter(self._encode_plain(texts.filter(pc.invert(odd))))
        if not pc.any(odd).as_py():
            return list(plain)
        cut = [pieces_of(t) for t in texts.filter(odd).to_pylist()]
        counts = Counter(p for pieces in cut for p in pieces)
        known = dict(zip(counts, self._ids(list(counts), list(counts.values()))))
        others = (b"".join(map(known.__getitem__, pieces)) for pieces in cut)
        return [next(others if is_odd else plain) for is_odd in odd.to_pylist()]

    def _encode_plain(self, texts: pa.Array) -> list[bytes]:
        """As ``encode``, for texts where every space may be cut at."""
        if not len(texts):
            return []
        chunks = pc.split_pattern(texts, " ")
        coded = chunks.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        of_text = np.asarray(chunks.offsets, np.int64) - chunks.offsets[0].as_py()
        # a text's first chunk has no space in front, so it is a piece of its own
        first, codes[of_text[:-1]] = np.unique(codes[of_text[:-1]], return_inverse=True)
        codes[of_text[:-1]] += len(coded.dictionary)
        later = pc.binary_join_element_wise("", coded.dictionary, " ").to_pylist()
        pieces = later + coded.dictionary.take(pa.array(first)).to_pylist()
        ids = self._ids(pieces, np.bincount(codes, minlength=len(pieces)).tolist())
        # string the ids together: for each chunk, a run of places in the ids of all pieces
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        table = np.frombuffer(b"".join(ids), "<u4")
        counts = sizes[codes]
        ends = np.cumsum(counts)
        places = np.repeat(starts[codes] - (ends - counts), counts)
        places += np.arange(len(places))
        out = table[places].tobytes()
        cuts = (np.concatenate([[0], ends])[of_text] * 4).tolist()
        return [out[a:b] for a, b in zip(cuts, cuts[1:])]
