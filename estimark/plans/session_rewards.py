"""What logged sessions seem to be after: rewards that explain visits and choices.

Spark reduces the logs to counts of (state, action, next state), whose number is fixed by
the pages and actions.  Both estimators then solve the soft Bellman equation on that
small process: people take an action more often the more it promises, now and later.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.plans.sessions import GAMMA, TERMINAL, transitions


@dataclass(frozen=True)
class Process:
    """Choices and moves between numbered states; states without actions end a session."""
    states: list[str]
    actions: list[str]
    move: np.ndarray  # probability of the next state by state and action
    chosen: np.ndarray  # times that each action was taken in each state
    start: np.ndarray  # share of sessions that start in each state
    reward: np.ndarray  # mean logged reward by state and action


def logged_process(steps: DataFrame, cohort: str | None = None) -> Process:
    """Moves from all sessions; choices and starts from those of ``cohort``, or all."""
    own = F.lit(True) if cohort is None else F.coalesce(F.col("cohort") == cohort, F.lit(False))
    rows = steps.groupBy("state", "action", "next_state").agg(
        F.count("*").alias("n"), F.count_if(own).alias("chosen"), F.count_if(own & (F.col("step") == 0)).alias("starts"),
        F.sum("reward").alias("reward")).where("state is not null and action is not null").collect()
    rows = [r for r in rows if r["state"] not in TERMINAL]
    states = sorted({r["state"] for r in rows} | {r["next_state"] for r in rows if r["next_state"]})
    actions = sorted({r["action"] for r in rows})
    move = np.zeros((len(states), len(actions), len(states)))
    seen, chosen, reward = (np.zeros(move.shape[:2]) for _ in range(3))
    start = np.zeros(len(states))
    for r in rows:
        at = states.index(r["state"]), actions.index(r["action"])
        seen[at] += r["n"]
        reward[at] += r["reward"]
        start[at[0]] += r["starts"]
        if r["next_state"]:  # a lost step hides where the session went, not what was chosen
            move[at][states.index(r["next_state"])] += r["n"]
            chosen[at] += r["chosen"]
    total = move.sum(axis=2, keepdims=True)
    return Process(states, actions, np.divide(move, total, where=total > 0, out=np.zeros_like(move)), chosen,
                   start / max(start.sum(), 1), reward / np.maximum(seen, 1))


def soft_policy(move: np.ndarray, reward: np.ndarray, end: np.ndarray, gamma: float) -> tuple[np.ndarray, np.ndarray]:
    """(values, choice probabilities) when actions are taken in proportion to the exponential of what they promise.

    ``reward`` is by state and action, ``end`` the value of states without actions.
    """
    possible = move.sum(axis=2) > 0
    ends = ~possible.any(axis=1)
    value = np.where(ends, end, 0.0)
    while True:
        promise = np.where(possible, reward + gamma * move @ value, -np.inf)
        top = np.where(ends, 0.0, promise.max(axis=1, initial=-np.inf))
        weight = np.exp(promise - top[:, None])
        new = np.where(ends, end, top + np.log(np.where(ends, 1.0, weight.sum(axis=1))))
        if np.abs(new - value).max(initial=0) <= 1e-12 * max(1.0, np.abs(new).max(initial=0)):
            return new, weight / np.where(ends, 1.0, weight.sum(axis=1))[:, None]
        value = new


def discounted_visits(move: np.ndarray, policy: np.ndarray, start: np.ndarray, gamma: float) -> np.ndarray:
    """Expected visits of every state, a visit after t steps counting ``gamma ** t``."""
    step = np.einsum("sa,sat->st", policy, move)
    return np.linalg.solve(np.eye(len(start)) - gamma * step.T, start)


def visit_rewards(move: np.ndarray, start: np.ndarray, visits: np.ndarray, gamma: float, penalty: float = 1e-6) -> np.ndarray:
    """Rewards of states under which the soft policy makes the given visits, of all such rewards nearly the smallest.

    Minimises the soft value of the start less the rewards of the visits, which is convex; the gradient is the
    difference between expected and given visits.
    """
    def state_of(weights):
        value, policy = soft_policy(move, np.repeat(weights[:, None], move.shape[1], axis=1), weights, gamma)
        expected = discounted_visits(move, policy, start, gamma)
        return (start @ value - weights @ visits + penalty / 2 * weights @ weights, expected - visits + penalty * weights)
    weights = np.zeros(len(start))
    loss, slope = state_of(weights)
    for _ in range(200):
        if np.abs(slope).max(initial=0) < 1e-8:
            return weights
        curve = np.column_stack([(state_of(weights + 1e-5 * unit)[1] - slope) / 1e-5 for unit in np.eye(len(weights))])
        step = -np.linalg.lstsq((curve + curve.T) / 2 + penalty * np.eye(len(weights)), slope, rcond=None)[0]
        size = 1.0
        while (new := state_of(weights + size * step))[0] > loss + 1e-4 * size * (slope @ step) + 1e-13 * (1 + abs(loss)):
            size /= 2
            if size < 1e-10:
                raise ArithmeticError("the rewards don't settle")
        weights, (loss, slope) = weights + size * step, new
    raise ArithmeticError("the rewards don't settle")


def choice_rewards(process: Process, features: np.ndarray, gamma: float) -> tuple[np.ndarray, np.ndarray]:
    """(weights, covariance) of the features by state and action that make the logged choices most likely.

    Each step solves the Bellman equation for the current weights and differentiates through it.
    """
    n, move = process.chosen, process.move
    k = features.shape[2]

    def state_of(weights):
        _, policy = soft_policy(move, features @ weights, np.zeros(len(move)), gamma)
        mean = np.einsum("sa,sak->sk", policy, features)
        slopes = np.linalg.solve(np.eye(len(move)) - gamma * np.einsum("sa,sat->st", policy, move), mean)
        score = features + gamma * np.einsum("sat,tk->sak", move, slopes) - slopes[:, None]
        fit = (n[n > 0] * np.log(policy[n > 0])).sum()
        information = np.einsum("s,sa,sak,sal->kl", n.sum(axis=1), policy, score, score)
        return fit, np.einsum("sa,sak->k", n, score), information
    weights = np.zeros(k)
    fit, slope, information = state_of(weights)
    for _ in range(500):
        step = np.linalg.lstsq(information, slope, rcond=1e-10)[0]
        if slope @ step <= 1e-12 * (1 + abs(fit)):
            return weights, np.linalg.pinv(information, rcond=1e-10)
        size = 1.0
        while (new := state_of(weights + size * step))[0] < fit:
            size /= 2
            if size < 1e-10:
                return weights, np.linalg.pinv(information, rcond=1e-10)
        weights, (fit, slope, information) = weights + size * step, new
    raise ArithmeticError("the weights don't settle")


def session_maxent_reward(spark: SparkSession, data_dir: str, gamma: float = GAMMA) -> DataFrame:
    """Reward of every page under which a maximum-entropy policy visits pages as often as expert sessions do.

    Observed visits follow from the experts' logged choices and the moves of all sessions, so that lost steps don't count
    as pages that nobody saw.
    """
    p = logged_process(transitions(spark, data_dir), "expert")
    taken = p.chosen.sum(axis=1, keepdims=True)
    policy = np.divide(p.chosen, taken, where=taken > 0, out=np.zeros_like(p.chosen))
    observed = discounted_visits(p.move, policy, p.start, gamma)
    weights = visit_rewards(p.move, p.start, observed, gamma)
    _, soft = soft_policy(p.move, np.repeat(weights[:, None], len(p.actions), axis=1), weights, gamma)
    expected = discounted_visits(p.move, soft, p.start, gamma)
    return spark.createDataFrame([(s, float(w), float(o), float(e)) for s, w, o, e in zip(p.states, weights, observed, expected)],
                                 "state string, weight double, observed_visits double, expected_visits double")


def session_dynamic_choice(spark: SparkSession, data_dir: str, gamma: float = GAMMA) -> DataFrame:
    """What each action is worth to the people who choose it, with standard errors, if they look ahead.

    ``order_value`` is the worth of 100 units of logged reward, every action's weight its own worth or cost relative to
    leaving.
    """
    p = logged_process(transitions(spark, data_dir))
    named = [a for a in p.actions if a != "leave"]
    features = np.stack([p.reward / 100, *(np.broadcast_to(np.array(p.actions) == a, p.reward.shape) for a in named)], axis=2).astype(float)
    weights, covariance = choice_rewards(p, features, gamma)
    rows = [(name, float(w), float(np.sqrt(v)) if v > 0 else None) for name, w, v in zip(["order_value", *named], weights, np.diag(covariance))]
    return spark.createDataFrame(rows, "feature string, weight double, std_error double")
