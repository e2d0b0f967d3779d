import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import negatives, queries, spectral, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, vector string, rank string"


def drawn(count, wide, labels=3, seed=0):
    """Made-up vectors near a few centres, with coarse entries, so that many scores are equal."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, wide))
    rows = np.round((centres[draw.integers(0, 4, count)] + 0.5 * draw.normal(size=(count, wide))) * 4) / 4
    return [(int(i * 3), [float(x) for x in v], int(draw.integers(0, labels)), "", "", "") for i, v in enumerate(rows)]


def hard_negatives_plainly(rows, scale, is_anchor, positives=5, most=3, low=50, high=95):
    ids = [r[0] for r in rows]
    labels = {r[0]: r[2] for r in rows}
    vectors = {r[0]: np.floor(np.array(r[1], dtype=np.float32).astype(float) * scale).astype(int) for r in rows}
    out = set()
    for a in filter(is_anchor, ids):
        score = {i: int(vectors[a] @ vectors[i]) for i in ids if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:positives]:
            fit = [i for i in ranked if labels[i] != labels[a] and low * score[p] <= 100 * score[i] <= high * score[p]]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(fit[:most], 1)}
    return out


@pytest.mark.parametrize("count, wide, labels, block", [(300, 16, 3, 17), (300, 16, 3, 4096), (90, 13, 40, 17), (40, 3, 1, 17)])
def test_negatives_equal_plain_search(spark, monkeypatch, count, wide, labels, block):
    monkeypatch.setattr(negatives, "CANDIDATES", block)
    monkeypatch.setattr(negatives, "ANCHORS", 6)
    rows = drawn(count, wide, labels)
    found = queries.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want = hard_negatives_plainly(rows, 256, lambda i: i % 50 == 0)
    got = [(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want and (want or labels == 1)


def test_rows_that_cannot_be_scored_take_no_part(spark):
    rows = drawn(120, 8)
    inf, nan = float("inf"), float("nan")
    broken = [(1, None, 1), (2, [], 1), (4, [1.0] * 7 + [None], 1), (5, [nan] * 8, 1), (50, [inf] * 8, 1), (100, [-inf] + [0.0] * 7, 0), (7, [9.0] * 8, None),
              (None, [9.0] * 8, 1), (8, [1e30] * 8, 1)]
    repeated = [rows[0], rows[0], rows[5]]
    given = spark.createDataFrame(rows + repeated + [(*b, "", "", "") for b in broken], SCHEMA)
    assert sorted(queries.hard_negatives(given).collect()) == sorted(queries.hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect())
    assert queries.hard_negatives(given.where("false")).count() == 0


@pytest.mark.parametrize("largest", [1, 100, 1 << 18])
def test_scores_are_inner_products(largest):
    draw = np.random.default_rng(largest)
    a, b = draw.integers(-largest, largest, (700, 20)), draw.integers(-largest, largest, (9, 20))
    assert (negatives.scores(negatives.bit_planes(a), negatives.subset_sums(b)) == a @ b.T).all()


@pytest.mark.parametrize("spectrum", [np.arange(1.0, 33), np.r_[np.ones(10), np.full(12, 5.0), np.zeros(10)], 10.0 ** -np.arange(32), np.zeros(32)])
def test_eigenvectors(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(32, 32)))
    a = turn * spectrum @ turn.T
    a = (a + a.T) / 2
    values, vectors = spectral.eigenvectors(a)
    size = max(np.linalg.norm(a), 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(a)[::-1]).max() <= 1e-14 * size
    assert np.linalg.norm(a @ vectors - vectors * values) <= 1e-14 * size
    assert np.abs(vectors.T @ vectors - np.eye(32)).max() < 1e-14


def test_whitened_vectors_equal_plain_computation(spark):
    draw = np.random.default_rng(1)
    x = np.floor(draw.normal(size=(400, 6)) * [900, 500, 300, 200, 100, 0] + 100_000).astype(int)
    rows = [(i, [int(c) for c in v], "") for i, v in enumerate(x)] + [(900, None, ""), (901, [1, None, 1, 1, 1, 1], ""), (902, [], "")]
    rows.append(rows[3])  # a repeated row counts again
    x = np.vstack([x, x[3]])
    out = queries.whitened_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string").repartition(5))
    got = out.toPandas().sort_values(["component", "vec_id"])
    n, total = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == n * 6 and set(got.n) == {n}
    order = np.argsort([r[0] for r in rows[:400]] + [3], kind="stable")
    for k in range(5):
        one = got[got.component == k + 1]
        want = ((x - total / n) @ vectors[:, k] / np.sqrt(values[k]))[order]
        assert min(np.abs(one.whitened - want).max(), np.abs(one.whitened + want).max()) < 1e-9
        assert np.abs(one.explained - values[k] / values.sum()).max() < 1e-12
        assert (one.deviation.to_numpy() == ((n * x - total) ** 2).sum(axis=1)[order]).all()
    assert got[got.component == 6].whitened.isna().all()  # the last dimension doesn't vary
    assert 0 <= got.identity_error.max() < 1e-9


def test_whitening_of_few_vectors(spark):
    schema = "vec_id long, vector array<long>"
    assert queries.whitened_vectors(spark.createDataFrame([], schema)).count() == 0
    one = queries.whitened_vectors(spark.createDataFrame([(1, [5, 6])], schema)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in one] == [(1, 1, 0, None, None, None), (2, 1, 0, None, None, None)]


def test_vectors_of_fractions_whiten_too(spark):
    x = np.random.default_rng(2).normal(size=(300, 5)) @ np.random.default_rng(4).normal(size=(5, 5)) + 7
    rows = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    out = np.array([r.whitened for r in whitening.whiten(rows, whitening.fit(rows), 5).collect()])
    assert np.abs(np.cov(out.T, bias=True) - np.eye(5)).max() < 1e-12
