"""Graph jobs against direct Python computations on small tables."""

import collections

import numpy as np
import pandas as pd
import pytest

from hirelake import jobs
from oracle_compare import data_dir


def _edges(scale):
    t = pd.read_parquet(f"{data_dir(scale)}/staged_trips.parquet")
    src = t.startstation_name.str.replace(",", "", regex=False)
    dst = t.endstation_name.str.replace(",", "", regex=False)
    return collections.Counter(zip(src, dst))


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_station_flow_rank(spark, scale):
    w = _edges(scale)
    keys = sorted({a for a, _ in w} | {b for _, b in w})
    ix = {k: i for i, k in enumerate(keys)}
    n = len(keys)
    m = np.zeros((n, n))
    for (a, b), c in w.items():
        m[ix[a], ix[b]] += c
    out = m.sum(axis=1)
    # solve rank = 0.15/N + 0.85 * (P^T rank + dangling/N) exactly as a linear system
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    a = np.eye(n) - 0.85 * p.T
    rank = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = {r.station_key: r for r in jobs.station_flow_rank(spark, data_dir(scale)).collect()}
    assert set(got) == set(keys)
    assert abs(sum(r.rank for r in got.values()) - 1) < 1e-9
    for k in keys:
        assert abs(got[k].rank - rank[ix[k]]) < 1e-9
        assert got[k].out_hires == out[ix[k]]
        assert got[k].in_hires == m[:, ix[k]].sum()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_station_borough_propagation(spark, scale):
    w = _edges(scale)
    seed = pd.read_parquet(f"{data_dir(scale)}/station_boroughs.parquet")
    nb = collections.defaultdict(collections.Counter)
    for (a, b), c in w.items():
        if a != b:
            nb[a][b] += c
            nb[b][a] += c
    keys = {a for a, _ in w} | {b for _, b in w}
    per = seed.groupby("station_name").borough.nunique()
    fixed = {k: seed[seed.station_name == k].borough.iloc[0] for k in keys if per.get(k, 0) == 1}
    label = {k: fixed.get(k) for k in keys}
    changed = {k: 0 for k in keys}
    for r in range(1, 51):
        new = dict(label)
        for k in keys:
            if k in fixed:
                continue
            score = collections.Counter()
            for o, c in nb[k].items():
                if label[o] is not None:
                    score[label[o]] += c
            if score:
                best = min(score.items(), key=lambda x: (-x[1], x[0]))[0]
                if best != label[k]:
                    new[k] = best
                    changed[k] = r
        if new == label:
            break
        label = new
    got = {r.station_key: (r.borough, r.changed_round)
           for r in jobs.station_borough_propagation(spark, data_dir(scale)).collect()}
    want = {k: (label[k], changed[k]) for k in keys if k not in fixed}
    assert got == want
