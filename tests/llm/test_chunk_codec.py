"""What the codec remembers between calls. All texts are made up for the tests."""

import tracemalloc

import pyarrow as pa

from fleetlens.llm.chunk_codec import ChunkCodec


def test_words_that_stand_once_take_no_memory_between_calls():
    asked = []

    def encode_pieces(pieces):
        asked.extend(pieces)
        return [len(piece).to_bytes(4, "little") for piece in pieces]

    codec = ChunkCodec(encode_pieces)
    codec.encode(pa.array(["a b", " "]))  # pyarrow loads modules on first use
    tracemalloc.start()
    try:
        for call in range(10):
            words = " ".join(f"the w{call}x{i}" for i in range(10_000))
            texts = pa.array([f"a {words}", f"a  {words}" if call % 2 else ""])
            for text, ids in zip(texts.to_pylist(), codec.encode(texts)):
                assert sum(ids[::4]) == len(text)
            del words, texts, text, ids
        n_asked = len(asked)
        repeated = asked.count(" the")
        asked.clear()
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert n_asked >= 100_000 and repeated == 1
    assert held < 5_000_000
