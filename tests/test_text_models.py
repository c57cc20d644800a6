import numpy as np

from estimark.operators.topics import digamma, fit_topics, mixtures


def test_topics_part_two_subjects(spark):
    # made-up documents: words 0 to 4 or words 5 to 9, all with word 10; some documents occur more than once
    draw = np.random.default_rng(4)
    rows = []
    for i in range(400):
        words = sorted(draw.choice(5, 3, replace=False) + 5 * (i % 2))
        rows.append(([*map(int, words), 10], [*map(float, draw.integers(1, 4, 3)), 1.0], int(1 + i % 3)))
    shares = fit_topics(spark.createDataFrame(rows, "words array<int>, counts array<double>, n long"), 11, 2)
    assert np.allclose(shares.sum(axis=1), 1)
    first, second = shares[np.argsort(-shares[:, 0])]
    assert first[:5].sum() > 0.8 and second[5:10].sum() > 0.8
    often = [sum(n * c for w, counts, n in rows for x, c in zip(w, counts) if x == word) for word in range(5)]
    assert np.allclose(first[:5] / first[:5].sum(), np.array(often) / sum(often), atol=0.01)


def test_mixtures_settle_like_single_documents():
    draw = np.random.default_rng(5)
    sizes, topics = draw.integers(1, 30, 60), draw.gamma(1, 1, (8, 3))
    word, count = draw.integers(0, 8, sizes.sum()), draw.integers(1, 5, sizes.sum()).astype(float)
    start = np.cumsum(sizes) - sizes
    found = mixtures(start, topics[word], count, 0.3)
    for i, (a, n) in enumerate(zip(start, sizes)):
        assert np.allclose(found[i], mixtures(np.array([0]), topics[word[a:a + n]], count[a:a + n], 0.3)[0], atol=1e-9)
        assert np.isclose(found[i].sum(), 0.9 + count[a:a + n].sum())
    assert np.allclose(digamma(np.array([0.5, 1.0, 10.0])), [-1.9635100260, -0.5772156649, 2.2517525890], atol=1e-6)
