"""Encoding and decoding of whole texts by a word-based BPE vocabulary, with reuse of what texts share.

Texts are cut where a hash rolling over their bytes says so, which puts the cuts of copied
passages at the same places. A chunk that an earlier text had is not encoded again. A word
that a cut divides is encoded from its whole text, so the result is that of the text in one piece.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: A cut follows each run of so many bytes whose hash has its highest bits, so many of them, all zero.
ROLLING = 8
CUT_BITS = 9
SPREAD = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of chunks, and number of words, that a Python process remembers before it starts afresh.
CHUNK_MEMORY = 32 << 20
WORD_MEMORY = 1_000_000


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def cuts(text: bytes) -> list[int]:
    """Places to cut a text, which depend only on the bytes right before them."""
    if len(text) < ROLLING:
        return []
    runs = np.ndarray(len(text) - ROLLING + 1, np.uint64, text, strides=(1,))
    return (np.flatnonzero(runs * SPREAD >> np.uint64(64 - CUT_BITS) == 0) + ROLLING).tolist()


class Chunk(NamedTuple):
    """A chunk's tokens without those of the words at its ends, which may go on in its neighbours."""

    start: bytes  #: up to the first white space
    tokens: bytes  #: of the words between
    end: bytes | None  #: from the last white space; None if there is none


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary, which later tasks of the same process use on."""
    return Encoder(vocabulary)


class Encoder(dict[bytes, bytes]):
    """Encodes texts word by word; a word's tokens do not depend on its neighbours.

    Holds the tokens of the words seen so far, as 32-bit numbers.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self[b"a b"] != self[b"a"] + self[b"b"] or self.tokenizer.decoder:
            raise ValueError("tokens of this vocabulary hold white space or need a decoder")
        self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.chunks: dict[bytes, Chunk] = {}
        self.held = 0

    def __missing__(self, word: bytes) -> bytes:
        tokens = array("i", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        self[word] = tokens
        return tokens

    def _chunk(self, text: bytes) -> Chunk:
        chunk = self.chunks.get(text)
        if chunk is None:
            words = text.split()
            if not words or len(words[0]) == len(text):
                chunk = Chunk(text.strip(), b"", b"" if not words and text else None)
            else:
                start = words.pop(0) if text[0] not in WHITE_SPACE else b""
                end = words.pop() if words and text[-1] not in WHITE_SPACE else b""
                chunk = Chunk(start, b"".join(map(self.__getitem__, words)), end)
            if self.held > CHUNK_MEMORY:
                self.chunks, self.held = {}, 0
            self.chunks[text] = chunk
            self.held += len(text) + len(chunk.tokens)
        return chunk

    def encode(self, text: bytes) -> np.ndarray:
        if len(self) > WORD_MEMORY:
            self.clear()
        edges = [0, *cuts(text), len(text)]
        found, open_word = [], [b""]
        for at, end in zip(edges, edges[1:]):
            chunk = self._chunk(text[at:end])
            open_word.append(chunk.start)
            if chunk.end is not None:
                found += (self[b"".join(open_word)], chunk.tokens)
                open_word = [chunk.end]
        found.append(self[b"".join(open_word)])
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, tokens: np.ndarray) -> str:
        """The text of some tokens, which a vocabulary without a decoder joins by spaces."""
        return " ".join(map(self.names.__getitem__, tokens.tolist()))


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, tokens, decoded`` for every row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is the path of a tokenizer file, read on Spark's driver. Special tokens
    are not added, but found where a text names them. Null texts count as empty, which have
    no tokens. ``decoded`` is what the vocabulary makes of the tokens, not always the text.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            tokens = [own.encode(text.as_py() or b"") for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, tokens)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([[], *tokens]), pa.int32()))
            decoded = pa.array(map(own.decode, tokens), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, decoded], ["doc_id", "tokens", "decoded"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, tokens array<int>, decoded string")
