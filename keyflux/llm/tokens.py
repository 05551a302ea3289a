"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one would split tokens that cross their borders and count too
many. Here each text is encoded once; the tokens' spans are matched with the sections by
position, and a token that crosses a border belongs to the section it starts in.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once. Longer texts are cut at the next place where ``SPLIT`` always ends a match.
PIECE = 1 << 20
WORD_END = re.compile(r"\w(?=[ \n])")
#: ``SPLIT`` looks ahead after blanks, for which a run of a million is too much. These characters are its ``\s``.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(folder: str | None = None) -> str:
    """The default rank file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoder(ranks: bytes, split: str = SPLIT) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and the length in bytes of each token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=table, special_tokens={}), lengths


def line_lengths(text: Column) -> Column:
    """Byte lengths of a text's lines, each with its line feed."""
    return F.transform(F.split(text, r"(?<=\n)", -1), lambda line: F.octet_length(line).cast("long"))


def pieces(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` in parts that have the same tokens as the whole, and whether each is a long run of blanks."""
    start = 0
    for run in LONG_BLANKS.finditer(text):
        # The last blank before a word belongs to the word's match.
        end = run.end() - (run.end() < len(text))
        yield from ((part, False) for part in _short(text[start : run.start()]))
        yield text[run.start() : end], True
        start = end
    yield from ((part, False) for part in _short(text[start:]))


def _short(text: str) -> Iterator[str]:
    start = 0
    while end := WORD_END.search(text, start + PIECE):
        yield text[start : end.end()]
        start = end.end()
    yield text[start:]


def count_by_section(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, section, n_bytes, n_tokens`` for every section of every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``sections``, the byte lengths of consecutive
    sections that make up the text. Sections are numbered from 0. ``vocabulary`` is the
    path of a rank file, read on the driver. Null texts and empty section lists give no
    rows; an empty text has one section of 0 tokens if it is listed as one.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = encoder(ranks.value)
        blanks, _ = encoder(ranks.value, r"\s+")
        for batch in batches:
            found = []
            for text, sections in zip(batch.column(1), batch.column(2), strict=True):
                parts = pieces(text.as_py())
                tokens = [np.array((blanks if blank else encoding).encode_ordinary(part), np.int64) for part, blank in parts]
                sizes = lengths[np.concatenate(tokens)]
                borders = np.cumsum(sections.values.to_numpy(zero_copy_only=False))
                inside = np.searchsorted(borders, np.cumsum(sizes) - sizes, side="right")
                found.append((np.diff(borders, prepend=0), np.bincount(inside, minlength=len(borders))[: len(borders)]))
            if not found:
                continue
            counts = [len(sizes) for sizes, _ in found]
            # One batch out for each batch in: small ones cost more than the tokens do.
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                    pa.array(np.concatenate([np.arange(count) for count in counts]), pa.int32()),
                    pa.array(np.concatenate([sizes for sizes, _ in found]), pa.int64()),
                    pa.array(np.concatenate([tokens for _, tokens in found]), pa.int64()),
                ],
                ["doc_id", "section", "n_bytes", "n_tokens"],
            )

    usable = docs.where("text is not null and size(sections) > 0").select("doc_id", "text", "sections")
    return usable.mapInArrow(run, "doc_id long, section int, n_bytes long, n_tokens long")
