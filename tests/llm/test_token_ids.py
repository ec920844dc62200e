"""Token ids and decoded texts against one encoding of each whole text by the tokenizers library."""

import os
import random
import sys

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer

from tidewater.llm import token_ids
from tidewater.llm.token_ids import ChunkEncoder, decode_documents, encode_documents, read_vocabulary


def _odd_texts() -> list[str]:
    rng = random.Random(5)
    words = ["the", "Don't", "naïve", "ß", "İstanbul", "42", "3.14", "''s", "你好", "é", "́", "👩‍👩‍👧", "<|endoftext|>", "a<|startoftext|>b",
             "\t", "", " ", " ", "\x85", "--", "x" * 40]
    texts = [rng.choice([" ", "  ", "\n", " \n "]).join(rng.choices(words, k=rng.randrange(300))) for _ in range(60)]
    return [*texts, "", " ", "\n\n", "a", " a", "a ", "same text", "same text", "no-blank" * 20_000, " " * 300_000 + "end", "word " * 50_000]


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_ids_equal_those_of_whole_texts(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"))
    encoder = ChunkEncoder(tokenizer, words_per_chunk=8)
    for text in _odd_texts():
        whole = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole, text[:80]


def test_kept_words_take_bounded_memory():
    encoder = ChunkEncoder(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    most = 0
    for start in range(0, 1_000_000, 50_000):  # made-up words, all different
        encoder.encode(" ".join(f"w{i:x}" for i in range(start, start + 50_000)))
        most = max(most, sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in encoder.words.items()) + sys.getsizeof(encoder.words))
    assert most < 120_000_000


def test_older_words_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(token_ids, "_WORD_BYTES", 100_000)
    encoder = ChunkEncoder(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    words = [f" word{i:x}" for i in range(1000)]  # made-up words, all different
    for start in range(0, 1000, 100):
        encoder.encode("".join(words[start : start + 100]))
    asked, encode = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: asked.extend(texts) or encode(texts))
    text = "".join(reversed(words))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert not [text for text in asked if len(text) > 4]


def test_joins_that_disagree_are_encoded_as_one():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.add_tokens([AddedToken("new york", normalized=False)])
    tokenizer.add_special_tokens([AddedToken("<cut>", lstrip=True)])
    encoder = ChunkEncoder(tokenizer, words_per_chunk=1)
    for text in ["in new york today", "one two <cut> three  <cut>four"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    # made-up rule of the agreement: a cut that is known to disagree must not be used
    encoder.agreeing = {"ne t": False}
    assert encoder._clean_cuts("one two")[0] == [0, 7]


def test_documents_round_trip(spark):
    texts = [None, *_odd_texts()]
    rows = spark.createDataFrame([(None if i == 3 else i % 50, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    vocabulary = read_vocabulary(spark)
    tokenizer = Tokenizer.from_str(vocabulary.value)
    got = decode_documents(encode_documents(rows, vocabulary), vocabulary).collect()
    want = []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((None if i == 3 else i % 50, len(ids), ids, tokenizer.decode(ids, skip_special_tokens=False)))
    key = lambda row: (str(row[0]), row[1], row[3])
    assert sorted([(r.doc_id, r.n_tokens, np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in got], key=key) == sorted(want, key=key)


def test_bytes_decode_to_the_text_itself(spark):
    vocabulary = read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = _odd_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.decoded for r in decode_documents(encode_documents(rows, vocabulary), vocabulary).collect()}
    assert got == dict(enumerate(texts))
    assert encode_documents(rows.limit(0), vocabulary).count() == 0
    assert decode_documents(spark.createDataFrame([(None,)], "token_ids binary"), vocabulary).first().decoded is None
