import hashlib
import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from canopy.llm.bpe import decode_ids, encode, encode_texts, encoding, stretches
from canopy.llm.token_counts import TokenCounter, count_tokens

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, n_tokens int, row string"


def odd_texts():
    rng = random.Random(1)
    letters = ["a", "the", "Tion", " ", "  ", "\n", "\t", "\r\n", " ", "\x1c", " ", "'s", "'ll", "é", "ß", "中文", "🙂", "½", "12",
               ".", "!!", "###", "_", "<|endoftext|>", "<|end", "́"]
    made = ["".join(rng.choices(letters, k=rng.randrange(1, 40))) for _ in range(600)]
    return ["", " ", "  a", "a  ", "a\n b", "a \n b", " a b", *made, "x" * 5000, "word " * 3000, "\n" * 300, " " * 300 + "a", "a<|endoftext|> b"]


def test_counts_equal_the_library():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    counter, library = TokenCounter(path), Tokenizer.from_file(path)
    for text in odd_texts():
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_count_rows(spark):
    rows = [(1, None, 5, "x"), (1, "", 5, "x"), (None, "é a" * 700, None, None), (3, "Hello world", 1, "y")]
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    found = count_tokens(spark.createDataFrame(rows, SCHEMA), path).collect()
    assert [tuple(r)[:2] + (r.over_limit,) for r in found] == [(1, 0, False), (1, 0, False), (None, 2800, True), (3, 11, False)]
    assert found[3].n_tokens == 2 and found[0].n_tokens == 0
    assert count_tokens(spark.createDataFrame([], SCHEMA), path).collect() == []


def test_stretches_do_not_change_the_ids():
    encoder = encoding(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    for text in odd_texts():
        assert "".join(stretches(text, 7)) == text
        assert [i for part in stretches(text, 7) for i in encoder.encode_ordinary(part)] == encoder.encode_ordinary(text), repr(text)
        assert encoder.decode_bytes(encode(encoder, text)) == text.encode()


def test_long_white_space():
    encoder = encoding(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    for space in (" ", "\n", " \n\t"):
        for text in (f"a{space * 70_000}b", f"a.{space * 70_000}", f"{space * 70_000}!\n{space * 70_000}\n1"):
            assert encode(encoder, text).tolist() == encoder.encode_ordinary(text)
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + " b"):
        assert encoder.decode_bytes(encode(encoder, text)) == text.encode()


def test_round_trip(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    rows = [(k, t, 1, "x") for k, t in enumerate([*odd_texts()[:50], None])]
    docs = spark.createDataFrame(rows, SCHEMA)
    coded = encode_texts(docs, path, decoded=True)
    assert coded.columns == ["doc_id", "n_tokens", "row", "token_ids", "decoded"]
    encoder = encoding(path)
    for r in coded.collect():
        text = rows[r.doc_id][1] or ""
        assert bytes(r.token_ids) == array("I", encoder.encode_ordinary(text)).tobytes() and bytes(r.decoded) == text.encode()
    back = decode_ids(encode_texts(docs.drop("n_tokens"), path).drop("text"), path)
    assert {r.doc_id: hashlib.md5(r.text.encode()).digest() for r in back.collect()} == {
        k: hashlib.md5((t or "").encode()).digest() for k, t, *_ in rows}
    assert encode_texts(docs.limit(0), path).collect() == []
