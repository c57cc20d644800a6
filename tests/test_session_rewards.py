"""Reward estimates on made-up processes with known rewards, and on the logs."""

import numpy as np
import pytest

from estimark.plans import session_rewards as R

GAMMA = 0.9


@pytest.fixture
def made_up():
    """Five states with three actions each, and an end."""
    draw = np.random.default_rng(3)
    move = np.zeros((6, 3, 6))
    move[:5] = draw.dirichlet(np.full(6, 0.7), (5, 3))
    move[2, 1] = 0  # never possible
    return move, np.append(draw.dirichlet(np.ones(5)), 0), draw


def plain_visits(move, policy, start):
    total, now = np.zeros(len(start)), start.copy()
    for t in range(600):
        total += GAMMA ** t * now
        now = sum(now[s] * policy[s, a] * move[s, a] for s in range(len(start)) for a in range(move.shape[1]))
    return total


def test_visits_under_known_rewards_are_matched(made_up):
    move, start, draw = made_up
    truth = draw.normal(size=6)
    _, policy = R.soft_policy(move, np.repeat(truth[:, None], 3, axis=1), truth, GAMMA)
    assert policy[2, 1] == 0 and np.allclose(policy[:5].sum(axis=1), 1)
    visits = plain_visits(move, policy, start)
    assert np.allclose(R.discounted_visits(move, policy, start, GAMMA), visits)
    found = R.visit_rewards(move, start, visits, GAMMA)
    _, again = R.soft_policy(move, np.repeat(found[:, None], 3, axis=1), found, GAMMA)
    assert np.allclose(plain_visits(move, again, start), visits, atol=1e-4)
    assert np.allclose(again, policy, atol=1e-2)


def test_weights_are_recovered_from_simulated_choices(made_up):
    move, start, draw = made_up
    features, truth = draw.normal(size=(6, 3, 2)), np.array([1.5, -0.7])
    _, policy = R.soft_policy(move, features @ truth, np.zeros(6), GAMMA)
    errors = []
    for _ in range(40):
        chosen = np.array([draw.multinomial(4000, p) if p.sum() else np.zeros(3) for p in policy])
        process = R.Process([], [], move, chosen, start, np.zeros((6, 3)))
        weights, covariance = R.choice_rewards(process, features, GAMMA)
        errors.append((weights - truth) / np.sqrt(np.diag(covariance)))
    assert np.abs(np.mean(errors, axis=0)).max() < 0.6 and 0.6 < np.std(errors) < 1.4


def test_rewards_of_the_logs(spark, sf01, odd):
    for data in (sf01, odd):
        pages = R.session_maxent_reward(spark, data).collect()
        assert max(abs(r["observed_visits"] - r["expected_visits"]) for r in pages) < 1e-3
        weights = R.session_dynamic_choice(spark, data).collect()
        assert weights[0]["feature"] == "order_value" and all(np.isfinite(r["weight"]) for r in weights)
