import numpy as np

from canopy.llm import hnsw
from canopy.llm.embedding_duplicates import embedding_components
from canopy.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, shard string"
ODD = [(900, None, 0, "x"), (901, [0.0] * 24, 0, "x"), (902, [float("nan")] + [1.0] * 23, 0, "x"),
       (903, [None] + [1.0] * 23, 0, "x"), (904, [float("inf")] * 24, 0, "x"), (905, [], 0, "x"), (906, [1.0, 2.0], 0, "x")]


def made_up_vectors(count=700, width=24):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(count // 7, width))
    noise = rng.choice([0.0, 0.01, 0.15, 1.0], size=(count, 1)) * rng.normal(size=(count, width))
    return (base[rng.integers(0, len(base), count)] + noise).astype(np.float32)


def cosine_table(x):
    x = x.astype(np.float64)
    return (x @ x.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))


def test_links_and_groups_equal_full_comparison(spark):
    x = made_up_vectors()
    labels = [None if k % 50 == 0 else k % 3 for k in range(len(x))]
    rows = [(k, [float(v) for v in x[k]], labels[k], "x") for k in range(len(x))] + ODD
    found = {r.vec_id: (r.n_links, r.component_id, r.kept)
             for r in embedding_components(spark.createDataFrame(rows, SCHEMA)).collect()}
    linked = cosine_table(x) >= 0.98
    np.fill_diagonal(linked, False)
    linked &= np.array([[a is not None and a == b for b in labels] for a in labels])
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.minimum(root, np.where(linked, root, len(x)).min(axis=1))
    assert found == {**{k: (int(linked[k].sum()), int(root[k]), bool(root[k] == k)) for k in range(len(x))},
                     **{r[0]: (0, r[0], True) for r in ODD}}


def test_neighbours_against_full_comparison(spark):
    x = made_up_vectors(1500)
    rows = spark.createDataFrame([(k, [float(v) for v in x[k]], 0, "x") for k in range(len(x))] + ODD, SCHEMA)
    found = nearest_neighbours(rows, rows.where("vec_id % 50 = 0")).collect()
    table, hits = cosine_table(x), 0
    for query in range(0, len(x), 50):
        near = sorted((-table[query, k], k) for k in range(len(x)) if k != query)[:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r[2] for r in mine], [table[query, r[1]] for r in mine], atol=1e-12)
        hits += len({r[1] for r in mine} & {k for _, k in near})
    assert hits >= 0.95 * len(found)
    assert {r.query_id for r in found} == set(range(0, len(x), 50))


def test_empty_and_single_vector(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(none, none).collect() == [] and embedding_components(none).collect() == []
    one = spark.createDataFrame([(1, [1.0, 2.0], 3, None), (1, [1.0, 2.0], 3, None)], SCHEMA)
    assert nearest_neighbours(one, one).collect() == []
    assert [(r.n_links, r.component_id) for r in embedding_components(one).collect()] == [(0, 1), (0, 1)]


def test_equal_vectors_tie_to_smaller_ids(spark):
    rows = spark.createDataFrame([(k, [1.0, 1.0], 0, None) for k in range(400)], SCHEMA)
    found = nearest_neighbours(rows, rows.where("vec_id = 100")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 3, 4]


def test_beams_reach_high_recall():
    x = hnsw.unit(made_up_vectors(3000, 32))
    graph = hnsw.build(x)
    _, score = hnsw.search(graph, x[:200], hnsw.audited_beam(graph, x[200:300], lambda s: s[:, 4] - 1e-6, 0.98))
    best = np.sort(x[:200] @ x.T, axis=1)[:, ::-1][:, :5]
    assert (score[:, :5] >= best - 1e-6).mean() > 0.95


def test_equal_vectors_count_as_links_of_their_own(spark):
    rows = [(5, [1.0, 0.0], "a"), (3, [1.0, 0.0], "a"), (9, [1.0, 0.0], "a"), (1, [1.0, 0.1], "a"), (2, [0.0, 1.0], "a"),
            (4, [1.0, 0.0], "b"), (6, [0.0, 1.0], "b"), (7, [0.0, 1.0], "b"), (8, [0.0, 1.0], None)]
    found = embedding_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {
        1: (3, 1), 3: (3, 1), 5: (3, 1), 9: (3, 1), 2: (0, 2), 4: (0, 4), 6: (1, 6), 7: (1, 6), 8: (0, 8)}


def test_large_groups_of_near_copies_lose_no_link(spark):
    rng = np.random.default_rng(5)
    center = rng.normal(size=24)
    x = np.concatenate([rng.normal(size=(900, 24)), center + 0.12 * rng.normal(size=(600, 24))])
    rows = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.98).sum(axis=1) - 1
    assert links.max() > 256
    assert {r.vec_id: r.n_links for r in embedding_components(rows).collect()} == dict(enumerate(links.tolist()))
