import random

import numpy as np
import pytest

from canopy.llm import repeated_bytes as R

SCHEMA = "doc_id long, text string, place long, kept int"


def expected(rows):
    """Every string of 100 bytes looked up in a set of those seen before."""
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            part = data[k : k + 100]
            if part in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(part)
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(data)))
        found[doc_id] = bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(gone), spans
    return found


def made_up_texts():
    rng = random.Random(2)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé日", k=rng.randrange(1, 8))) for _ in range(n))

    passages = [words(n) for n in (12, 25, 60, 400)]
    texts = ["", "short", "x" * 99, "x" * 100, "x" * 101, " " * 5000, "ab" * 3000, "\0" * 300, words(3000)]
    for _ in range(60):
        texts.append(" ".join(rng.choice([words(rng.randrange(1, 60)), rng.choice(passages)]) for _ in range(rng.randrange(1, 5))))
    texts += [texts[8][:7000] + "!" + texts[8][7000:]] * 3 + [passages[2]] * 5
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("crowded", [10_000, 3])
def test_equals_lookup_of_every_string(spark, monkeypatch, crowded):
    monkeypatch.setattr(R, "CROWDED", crowded)
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in rows], SCHEMA).repartition(5)
    found = {r.doc_id: (bytes(r.kept), sum(b - a for a, b in r.removed), len(r.removed)) for r in R.remove_repeated_bytes(docs).collect()}
    assert found == expected(rows)


def test_common_prefixes_equal_comparison():
    rng = np.random.default_rng(4)
    for length, letters in ((3, 2), (5, 3), (12, 2)):
        text = rng.integers(1, letters + 1, 600).astype(np.int16)
        text[200:260] = text[20:80]
        text[-1] = 0
        order = R.suffix_order(text)
        raw = text.astype(np.uint8).tobytes()
        shares = [raw[a : a + length] == raw[b : b + length] for a, b in zip(order[:-1], order[1:], strict=True)]
        ends = R.common_prefix_ends(text, order, length)
        clear = [a + length < len(text) and b + length < len(text) for a, b in zip(order[:-1], order[1:], strict=True)]
        assert [not x for x, ok in zip(ends[1:], clear, strict=True) if ok] == [x for x, ok in zip(shares, clear, strict=True) if ok]


def test_repeated_rows_missing_values_and_empty_table(spark):
    text = "".join(chr(33 + k * k % 90) for k in range(150))
    docs = spark.createDataFrame([(1, text, 1, 1), (1, text, 1, 1), (2, text, 1, 1), (2, None, 1, 1), (None, text, 1, 1)], SCHEMA)
    found = R.remove_repeated_bytes(docs).collect()
    assert sorted((r.doc_id or 0, None if r.kept is None else len(r.kept)) for r in found if r.kept is not None) == [
        (0, 150), (1, 0), (1, 0), (2, 0)]
    assert [r.doc_id for r in found if r.kept is None] == [2]
    assert R.remove_repeated_bytes(docs.limit(0)).collect() == []


def test_shared_pieces_spread_over_the_whole_bitmap(spark):
    copied = np.random.default_rng(7).integers(97, 123, 400_000).astype(np.uint8).tobytes()  # random letters, made up for the test
    shared, *_ = R._shared_pieces(spark.createDataFrame([(copied,), (copied,)], "text binary"))
    bits = np.flatnonzero(np.unpackbits(shared.view(np.uint8)))
    assert len(bits) > 10_000
    assert 0.45 < np.mean(bits < 4 * shared.nbytes) < 0.55
