"""Model jobs checked by their laws: brute-force nearest centres, least squares, bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import wholesale


def _points(df, cols):
    return np.array([[float(r[c]) for c in cols] for r in df.select(*cols).collect()])


def _vectors(df):
    return np.array([r.features.toArray() for r in df.select("features").collect()])


def _check_segments(seg_rows, pts, cols, k):
    centres = np.array([[r[c] for c in cols] for r in seg_rows])
    assert len(seg_rows) <= k
    d2 = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = d2.argmin(axis=1)
    sizes = np.bincount(nearest, minlength=len(centres))
    assert list(sizes) == [r["size"] for r in seg_rows]
    sd = pts.std(axis=0, ddof=1)
    for i in range(len(centres)):
        mean = pts[nearest == i].mean(axis=0)
        assert np.all(np.abs(mean - centres[i]) <= 1e-3 * sd + 1e-9)
    cost = d2.min(axis=1).sum()
    assert seg_rows[0]["cost"] == pytest.approx(cost, rel=1e-3)
    return centres


def test_wholesale_kmeans_laws(spark, medium):
    rows = wholesale.wholesale_kmeans_segments(spark, medium).collect()
    pts = _points(wholesale.points(spark, medium), wholesale.SPEND)
    centres = _check_segments(rows, pts, wholesale.SPEND, 3)
    assign = wholesale.wholesale_cluster_assignments(spark, medium)
    dist = np.array([r.distance for r in assign.orderBy("customer_id").collect()])
    ordered = _points(wholesale.points(spark, medium).orderBy("customer_id"), wholesale.SPEND)
    nearest = np.sqrt(((ordered[:, None, :] - centres[None]) ** 2).sum(axis=2).min(axis=1))
    np.testing.assert_allclose(dist, nearest, rtol=1e-3)
    profile = wholesale.wholesale_cluster_profile(spark, medium)
    assert profile.agg(F.sum("n")).first()[0] == len(pts)


def _assert_tuning(rows, metric):
    assert len(rows) == 12 and sum(r.chosen for r in rows) == 1
    best = min(r[metric] for r in rows)
    assert [r for r in rows if r.chosen][0][metric] == best
    assert {(r.reg_param, r.fit_intercept, r.elastic_net) for r in rows} == {
        (a, b, c) for a in (0.1, 0.01) for b in (True, False) for c in (0.0, 0.5, 1.0)
    }
    return best
