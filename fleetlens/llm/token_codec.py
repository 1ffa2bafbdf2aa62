"""Ids of a vocabulary file of the tokenizers library, whole texts at a time."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

from fleetlens.llm.chunk_codec import SPLIT_PATTERN, ChunkCodec


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself
    where it has a visible form in Latin-1, else the next free character from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_codec(vocabulary_path: str) -> ChunkCodec:
    """A codec for a byte-level BPE vocabulary file; one per worker process.

    Strings of special tokens inside a text are ordinary text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import regex
    from tokenizers import Tokenizer

    tokenize = Tokenizer.from_file(vocabulary_path).model.tokenize
    split = regex.compile(SPLIT_PATTERN).findall
    visible = byte_alphabet()

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        parts = list(map(split, pieces))
        known = {
            part: array("I", [t.id for t in tokenize(part.encode().decode("latin-1").translate(visible))]).tobytes()
            for part in {part for piece in parts for part in piece}
        }
        return [b"".join(map(known.__getitem__, piece)) for piece in parts]

    return ChunkCodec(encode_pieces)
