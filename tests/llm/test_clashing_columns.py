"""Operators that add columns to rows which have columns of these names already."""

from __future__ import annotations

import os

import pytest

from canopy.llm import bpe, line_dedup, quality, queries


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_added_columns_replace_those_of_the_same_name(spark):
    rows = [(1, "one\ntwo\nthree", 5, "a", "b", "x", "y"), (2, "one\ntwo\nthree", 6, "a", "b", "x", "y"), (3, None, 7, "a", "b", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Score int, token_ids string, decoded string, removed_lines string, shortened_lines string")
    neutral = quality.fit_on(spark.createDataFrame([], "text string, quality int"))
    scored = quality.score_quality(docs, neutral)
    assert scored.columns.count("score") == 1 and "Score" not in scored.columns
    assert all(0 <= r.score <= 1 for r in scored.select("score").collect())
    encoded = bpe.encode_texts(docs, queries.vocabulary("byte_bpe_50k.tiktoken"), decoded=True)
    assert {r.doc_id: bytes(r.decoded).decode() for r in encoded.select("doc_id", "decoded", "token_ids").collect()} == {
        1: "one\ntwo\nthree", 2: "one\ntwo\nthree", 3: ""}
    cut = line_dedup.remove_repeated_lines(docs).select("doc_id", "text", "removed_lines", "shortened_lines").collect()
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in cut)[:2] == [(1, "one\ntwo\nthree", []), (2, "", [0, 1, 2])]
