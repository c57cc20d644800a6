"""Topics of many documents by latent Dirichlet allocation, fitted by variational Bayes.

Documents with the same words get the same mixture of topics, so Spark first merges them.
Every iteration is one pass: a task finds the mixtures of its documents side by side
and returns how often each topic is expected to have written each word.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from estimark.operators.boosting import _total

#: Steps at most to a document's mixture, which is found once a step moves it by less than ``SETTLED`` words a topic.
STEPS, SETTLED = 100, 1e-3


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the logarithm of the gamma function, for positive numbers."""
    y = x + 6
    z = 1 / (y * y)
    return np.log(y) - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252)) - sum(1 / (x + i) for i in range(6))


def _spread_of(counts: np.ndarray) -> np.ndarray:
    """Exponential of the expected logarithms of the shares whose Dirichlet ``counts`` stand in the rows."""
    return np.exp(digamma(counts) - digamma(counts.sum(axis=1, keepdims=True)))


def mixtures(start: np.ndarray, share: np.ndarray, count: np.ndarray, prior: float, near: np.ndarray | None = None) -> np.ndarray:
    """Dirichlet counts of the topics of every document, searched from ``near`` if given.

    The words of document i begin at ``start[i]``; ``share`` has each word's share in every topic and ``count`` how often it occurs.
    """
    sizes = np.diff(np.append(start, len(count)))
    if near is None:
        near = np.add.reduceat(count, start)[:, None] / share.shape[1] + np.full((len(start), share.shape[1]), prior)
    found, left, now, moving = near.copy(), np.arange(len(start)), near, np.ones(len(start), bool)
    for _ in range(STEPS):
        own = _spread_of(now)
        written = count / np.einsum("ij,ij->i", np.repeat(own, sizes, axis=0), share)
        new = prior + own * np.add.reduceat(share * written[:, None], start)
        found[left[moving]] = new[moving]
        moving &= np.abs(new - now).mean(axis=1) >= SETTLED
        now = new
        if not moving.any():
            break
        if moving.mean() < 0.8:  # go on with the others alone
            kept = np.repeat(moving, sizes)
            left, now, sizes, share, count = left[moving], now[moving], sizes[moving], share[kept], count[kept]
            start, moving = np.cumsum(sizes) - sizes, moving[moving]
    return found


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            words, counts = (np.concatenate(frame[c].to_numpy()) for c in ("words", "counts"))
            block = frame["words"].map(len).to_numpy(), words, counts, frame["n"].to_numpy(), None
            yield pd.DataFrame({"block": [pickle.dumps(block)]})


def _settle(shares: np.ndarray, prior: float, block: tuple) -> tuple:
    """Find the mixtures, the last array of a block, from those of the iteration before."""
    sizes, word, count, n, near = block
    return sizes, word, count, n, mixtures(np.cumsum(sizes) - sizes, shares[word], count, prior, near)


def _written(shares: np.ndarray, blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
    """How often each topic is expected to have written each word in a task's documents."""
    total = np.zeros(shares.T.shape)
    for sizes, word, count, n, mixture in blocks:
        by_topic = np.repeat(_spread_of(mixture), sizes, axis=0) * shares[word]
        by_topic *= (np.repeat(n, sizes) * count / by_topic.sum(axis=1))[:, None]
        for own, column in zip(total, by_topic.T):
            own += np.bincount(word, column, len(own))
    yield total


def fit_topics(documents: DataFrame, n_words: int, k: int, iterations: int = 30, seed: int = 21) -> np.ndarray:
    """Share of every word in each of ``k`` topics, one row per topic.

    ``documents`` has ``words``, the numbers of a document's different words, ``counts`` and ``n``, how many documents are like it.
    """
    prior = 1 / k
    topics = np.random.default_rng(seed).gamma(100, 0.01, (k, n_words))
    states = [documents.mapInPandas(_blocks, "block binary").rdd.map(lambda row: pickle.loads(row[0])).persist()]
    for _ in range(iterations):
        shares = np.ascontiguousarray(_spread_of(topics).T)
        states.append(states[-1].map(partial(_settle, shares, prior)).persist())
        topics = prior + _total(states[-1].mapPartitions(partial(_written, shares)))
        states.pop(0).unpersist()
    states[0].unpersist()
    return topics / topics.sum(axis=1, keepdims=True)
