"""Encoding in chunks against the tokenizer library's encoding of whole texts."""

import random

import pytest
from keyflux.llm import bpe

PIECES = [
    "", " ", "\n", "'s", "''st", "hello<|endoftext|>x", "<|endof text|>", "é", "́abc", "ΑΣ ΑΣΑ", "你好", "a\x1cb\x85c\xa0d",
    "😀", "I'm we'll''ll '' 'S", " \t\r\n\x0b\x0c ", "ab12 34c", "<|startoftext|>", "ﬁ ǅ İ", "​", "plain words ",
]


@pytest.fixture(scope="module")
def vocabulary():
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        return file.read()


def test_chunks_give_the_tokens_of_whole_texts(vocabulary, monkeypatch):
    own = bpe.Encoder(vocabulary)
    monkeypatch.setattr(bpe, "WORD_MEMORY", 500)
    monkeypatch.setattr(bpe, "CHUNK_MEMORY", 5000)
    draw = random.Random(3)
    for bits in (1, 3, 9):
        monkeypatch.setattr(bpe, "CUT_BITS", bits)
        for _ in range(700):
            text = "".join(draw.choices(PIECES, k=draw.randint(0, 40)))
            whole = own.tokenizer.encode(text, add_special_tokens=False).ids
            assert own.encode(text.encode()).tolist() == whole, text


def test_copied_passages_are_encoded_once(vocabulary, monkeypatch):
    own = bpe.Encoder(vocabulary)
    draw = random.Random(4)
    passage = " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(3000)).encode()
    own.encode(passage)
    before = set(own.chunks)
    own.encode(b"Another start, " + passage + b" and end.")
    assert len(set(own.chunks) - before) <= 3 and len(before) > 10


def test_tables_with_odd_texts(spark, vocabulary):
    texts = [None, "", "One <|endoftext|> two", "word " * 60_000, "x" * 20_000, "One <|endoftext|> two"]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, tokens string")
    whole = bpe.Encoder(vocabulary).tokenizer
    found = bpe.encode(docs, bpe.vocabulary_path()).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.tokens == whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == whole.decode(row.tokens, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), bpe.vocabulary_path()).count() == 0


def test_vocabularies_with_white_space_are_refused():
    with open(bpe.vocabulary_path().replace(bpe.VOCABULARY, "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        bpe.Encoder(file.read())
