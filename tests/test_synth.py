import numpy as np

from estimark.plans import synth as S


def test_simplex_ridge_kkt():
    rng = np.random.default_rng(0)
    # made-up donor paths for the solver check
    x = rng.normal(size=(6, 9))
    y = rng.normal(size=6)
    w = S.simplex_ridge(x, y, 10.0)
    assert abs(w.sum() - 1) < 1e-12 and (w >= 0).all()
    a = x.T @ x + 10.0 * np.eye(9)
    g = 2 * (a @ w - x.T @ y)
    on = w > 1e-12
    mu = -g[on].mean()
    assert np.allclose(g[on] + mu, 0, atol=1e-9)
    assert (g[~on] + mu >= -1e-9).all()


def test_weights_on_simplex_and_p_value(spark, sf01):
    w = S.synthetic_control_weights(spark, sf01).collect()
    assert abs(sum(r.weight for r in w) - 1) < 1e-9 and all(r.weight >= 0 for r in w)
    pl = S.synthetic_control_placebos(spark, sf01).collect()
    kept = sum(1 for r in pl if r.kept)
    assert pl[0].p_value >= 1 / kept
