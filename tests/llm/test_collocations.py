import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from canopy.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, n long, score int, phrase string"


def expected(rows, min_count, top, contained=100):
    """Every phrase counted on its own, with Python's integers."""
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                f.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if a >= min_count and len(p[1]) > 1}
    held = defaultdict(int)
    for (lang, words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                held[lang, words[i:i + k]] = max(held[lang, words[i:i + k]], a)
    per_lang = defaultdict(list)
    for (lang, words), a in found.items():
        if 100 * held[lang, words] >= contained * a:
            continue
        score, _, left, right = min((1000 * a * n[lang] // (f[lang, words[:k]] * f[lang, words[k:]]), k,
                                     f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words)))
        per_lang[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return [(lang, rank, phrase.decode(), -a, left, right, n[lang], -score) for lang, rows in sorted(per_lang.items())
            for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)]


def made_up_rows():
    rng = random.Random(3)
    words = ["a", "b", "Ç", "ç", "É", "x" * 90, "you", "You", "new", "york", "|", "　", "日本"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "!?", "\r\n", ""]
    rows = [(None, "en"), ("", None), (" \t\n.", "en"), ("one", "fr"), ("new york, new york", None)]
    for _ in range(300):
        rows.append(("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None, ""])))
    rows.append(("the same words again " * 400, "en"))
    return rows


@pytest.mark.parametrize("min_count,top,contained", [(5, 10_000, 100), (2, 40, 60)])
def test_equals_separate_counts(spark, min_count, top, contained):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, lang, 1, 1, "x") for k, (t, lang) in enumerate(rows)], SCHEMA)
    found = C.collocations(docs, min_count, top, contained)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, min_count, top, contained)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(C, "_CHUNK", 50)
    texts = [text for text, _ in made_up_rows()]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], names=["lang", "text"])
    chunks = [words for words, _ in C._chunks(batch)]
    assert len(chunks) > 100
    monkeypatch.undo()
    (whole, _), = C._chunks(batch)
    assert [x for words in chunks for x in words.strings().to_pylist()] == whole.strings().to_pylist()
    assert [x for words in chunks for x in words.goes_on] == list(whole.goes_on)
    assert [x for words in chunks for x in words.word_keys()] == list(whole.word_keys())


def test_large_counts_stay_exact(spark, monkeypatch):
    big = 3_000_000_000_001
    counts = spark.createDataFrame([("en", [], 9 * big), ("en", ["a"], 2 * big), ("en", ["b"], 3 * big), ("en", ["a", "b"], big)],
                                   "lang string, words array<string>, f long")
    monkeypatch.setattr(C, "phrase_counts", lambda *_: counts)
    assert [r.score for r in C.collocations(counts).collect()] == [1000 * big * 9 * big // (6 * big * big)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert C.collocations(docs).collect() == []
    assert C.collocations(spark.createDataFrame([(1, None, None, 1, 1, "")], SCHEMA)).collect() == []
