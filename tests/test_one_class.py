import numpy as np

from estimark.plans import one_class as O


def _kernel_scores(x, nu, gamma):
    """Exact one-class fit: pairs of multipliers move until none lowers the objective."""
    kernel = np.exp(-gamma * ((x[:, None] - x[None]) ** 2).sum(axis=2))
    top = 1 / (nu * len(x))
    a = np.full(len(x), 1 / len(x))
    score = kernel @ a
    for _ in range(20000):
        up, down = np.where(a < top - 1e-12, score, np.inf).argmin(), np.where(a > 1e-12, score, -np.inf).argmax()
        if score[down] - score[up] < 1e-7:
            break
        step = min((score[down] - score[up]) / (2 - 2 * kernel[up, down]), top - a[up], a[down])
        a[up] += step
        a[down] -= step
        score += step * (kernel[:, up] - kernel[:, down])
    return score


def test_boundary_agrees_with_the_exact_kernel(spark):
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(size=(380, 2)) * [1, 0.5], rng.uniform(3, 5, (8, 2))])
    points = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)], "id long, a double, b double")
    rows = O.one_class_scores(points, "id", ["a", "b"], nu=0.1, gamma=0.5).orderBy("id").collect()
    exact = _kernel_scores(x, 0.1, 0.5)
    rank = lambda v: np.argsort(np.argsort(v))
    assert np.corrcoef(rank(exact), rank([r.score for r in rows]))[0, 1] > 0.97
    assert all(r.flag for r in rows[-8:])
    assert sum(r.flag for r in rows) == 38


def test_accounts_outside_are_the_given_share(spark, sf001, odd):
    for data in (sf001, odd):
        rows = O.one_class_outliers(spark, data).collect()
        assert 0 < sum(r.flag for r in rows) <= 0.05 * len(rows)
        assert all(r.flag == (r.score < 0) for r in rows)


def test_no_points(spark):
    assert O.one_class_scores(spark.createDataFrame([], "id long, a double"), "id", ["a"]).count() == 0
