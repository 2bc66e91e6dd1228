"""Line removal, mixing and sharding."""

import random
import re
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest

from canopy.llm import line_dedup
from canopy.llm.curriculum import curriculum, in_training_order
from canopy.llm.line_dedup import remove_repeated_lines
from canopy.llm.sharding import balanced_shards, difference
from corpus_pipeline import cut_repeated_lines

SCHEMA = "doc_id long, text string, source string, size int, key string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, 7, "x") for i, t, s in rows], SCHEMA)


def cut(rows):
    """Repeated three-line runs removed by plain Python, later places first seen in order."""
    seen, out = {}, {}
    for i, text in sorted(rows):
        lines = (text or "").split("\n")
        full = [k for k, x in enumerate(lines) if x.strip(" ")]
        covered = set()
        for k in range(max(1, len(full) - 2) if full else 0):
            run = tuple(lines[n].strip(" ") for n in full[k:k + 3])
            if run in seen:
                covered.update(full[k:k + 3])
            seen.setdefault(run, i)
        out[i] = sorted(covered)
    return out


def test_repeated_lines_equal_plain_python(spark):
    rng = random.Random(2)
    rows = [(k, "\n".join(rng.choice(["a", "b", "c", "", " d ", "d"]) for _ in range(rng.randrange(1, 9))), "s") for k in range(150)]
    rows += [(200, None, "s"), (201, "", None), (202, "only line", "s"), (203, "only line", "s"), (204, "z\n" * 3000, "s")]
    found = {r.doc_id: r for r in remove_repeated_lines(frame(spark, rows)).collect()}
    goal = cut([(i, t) for i, t, _ in rows])
    assert {i: r.removed_lines for i, r in found.items()} == goal
    for i, text, source in rows:
        kept = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in goal[i])
        assert found[i].text == (kept if not goal[i] or kept.strip() else "") and found[i].source == source
    assert found[203].text == "" and found[202].text == "only line"
    assert remove_repeated_lines(frame(spark, [])).collect() == []


def test_passages_inside_lines_are_cut(spark):
    rng = random.Random(8)

    def say(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    rows, planted = [], {}
    for k in range(0, 120, 2):
        passage, before, after = say(50 + k % 7), say(rng.randrange(40)), say(rng.randrange(40))
        rows.append((k, f"{say(30)} {passage} {say(30)}\n{say(5)}", "s"))
        wrapped = passage.replace(" ", "\n", 1) if k % 4 else passage
        rows.append((k + 1, f"{before} {wrapped} {after}", "s"))
        planted[k + 1] = passage.split(), before.split() + after.split()
    found = {r.doc_id: r for r in remove_repeated_lines(frame(spark, rows)).collect()}
    for i, text, _ in rows:
        if i not in planted:
            assert found[i].text == text and not found[i].removed_lines and not found[i].shortened_lines
            continue
        passage, own = planted[i]
        left = found[i].text.split()
        assert [w for w in left if w in set(own)] == own
        assert len(left) - len(own) <= len(passage) - 25 and found[i].removed_lines + found[i].shortened_lines


def test_texts_are_cut_once_whatever_follows(spark, monkeypatch):
    texts, cut_texts = spark.sparkContext.accumulator(0), line_dedup._cut

    def counted(text: pa.Array, lines: pa.Array, runs: pa.Array) -> pa.Array:
        texts.add(len(text))
        return cut_texts(text, lines, runs)

    monkeypatch.setattr(line_dedup, "_cut", counted)
    rows = [(k, "one\ntwo\nthree" + f"\n{k}" * (k % 2), 0) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = {r.doc_id: r.text for r in cut_repeated_lines(spark, docs, "").collect()}
    assert found == {0: "one\ntwo\nthree"} | {k: f"{k}" for k in range(1, 20, 2)}
    assert texts.value == len(rows)


def weights(spark):
    return spark.createDataFrame([("a", 6.0, 4.0), ("b", 2.0, 2.0), ("c", 0.5, 1.5), (None, 5.0, 5.0)], "source string, start double, end double")


def test_sources_meet_their_targets(spark):
    rng = random.Random(4)
    rows = [(k, "w " * rng.randrange(0, 60), s) for k, s in enumerate(["a"] * 30 + ["b"] * 900 + ["c"] * 300 + [None] * 200)]
    rows += [(5000, None, "a"), (5001, "x y", "no weight")]
    docs = frame(spark, rows)
    plan = curriculum(docs, weights(spark)).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    total = sum(size.values())
    taken, target, own = defaultdict(int), {}, {}
    for r in plan:
        assert r.size == size[r.doc_id] and len(r.positions) <= 3 and all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.size * len(r.positions)
        target[r.source], own[r.source] = r.target, r.source_size
    assert target["a"] == 3 * own["a"] and target[None] == 3 * own[None] and target["no weight"] == 0
    left = total - target["a"] - target[None]
    assert [target[s] for s in ("b", "c")] == pytest.approx([left * w / 3 for w in (2, 1)])
    assert all(abs(taken[s] - target[s]) <= 60 for s in target) and len(plan) == len(rows)
    due = [r.positions[0] for r in plan if r.positions]
    assert due == sorted(due)
    early = [sum(p < 0.5 for r in plan if r.source == s for p in r.positions) / sum(len(r.positions) for r in plan if r.source == s)
             for s in ("a", "b", "c")]
    assert early[0] > early[1] > early[2]  # shares above one half fall over time
    again = curriculum(docs.repartition(5), weights(spark)).collect()
    assert again == plan
    order = in_training_order(docs, curriculum(docs, weights(spark)))
    assert order.columns == docs.columns and order.count() == sum(len(r.positions) for r in plan)
    assert curriculum(docs.limit(0), weights(spark)).collect() == []


def test_difference_balances_indivisible_sizes():
    rng = random.Random(3)
    sizes = [rng.randrange(1, 10_000) for _ in range(500)]
    parts = difference([[s, 0, 0, 0] for s in sizes])
    assert all(sorted(p) == [0, 1, 2, 3] for p in parts)
    sums = [sum(s for s, p in zip(sizes, parts, strict=True) if p[0] == k) for k in range(4)]
    assert max(sums) - min(sums) <= 5


def test_shards(spark, monkeypatch):
    monkeypatch.setattr("canopy.llm.sharding.BLOCK", 100)  # several levels
    rng = random.Random(6)
    rows = [(k, rng.choice(["", None, "é" * rng.randrange(400), "same text"]), "s") for k in range(1500)]
    found = balanced_shards(frame(spark, rows), 4).collect()
    text = {i: (t or "") for i, t, _ in rows}
    shard, slots, size = {}, defaultdict(list), defaultdict(int)
    for r in found:
        assert r.size == len(text[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode())
        assert shard.setdefault(text[r.doc_id], r.shard) == r.shard
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(size) == 4 and max(size.values()) - min(size.values()) <= 0.01 * sum(size.values())
    assert balanced_shards(frame(spark, []), 4).collect() == []
