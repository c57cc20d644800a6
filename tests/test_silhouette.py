import numpy as np
import pytest

from estimark.operators.distance_sums import mean_silhouettes


def _all_pairs(x, labels):
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    names, out = sorted(set(labels)), {}
    mean = {g: apart[:, labels == g].sum(axis=1) for g in names}
    size = {g: (labels == g).sum() for g in names}
    for g in names:
        mine = labels == g
        a = mean[g][mine] / max(size[g] - 1, 1)
        b = np.min([mean[h][mine] / size[h] for h in names if h != g], axis=0)
        out[g] = (size[g], np.mean((b - a) / np.maximum(a, b)) if size[g] > 1 else 0.0)
    return out


@pytest.mark.parametrize("cell_points", [2000, 40])
def test_equals_all_pairs(spark, cell_points):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(size=(900, 3)) * [1, 0.6, 0.3], rng.uniform(-2, 2, (400, 3)), np.tile([[0.5, 0.1, 0]], (300, 1)),
                   [[3, 3, 3]]])
    labels = np.array([*rng.choice(["a", "b", "c"], 1600, p=[0.6, 0.3, 0.1]), "alone"])
    x[labels == "b"] += 0.4
    points = spark.createDataFrame([(g, *map(float, p)) for g, p in zip(labels.tolist(), x)],
                                   "g string, x double, y double, z double").repartition(3)
    found = {r.label: r for r in mean_silhouettes(points, "g", ["x", "y", "z"], cell_points).collect()}
    expected = _all_pairs(x, labels)
    assert found.keys() == expected.keys()
    for g, (n, s) in expected.items():
        assert found[g].n == n and found[g].mean_silhouette == pytest.approx(s, abs=1e-6 if cell_points < 100 else 1e-12)


def test_one_group_has_no_silhouette(spark):
    one = spark.createDataFrame([("a", 1.0, 2.0, 3.0)], "g string, x double, y double, z double")
    assert mean_silhouettes(one, "g", ["x", "y", "z"]).count() == 0
    assert mean_silhouettes(one.where("false"), "g", ["x", "y", "z"]).count() == 0
