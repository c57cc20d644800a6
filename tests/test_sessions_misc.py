import math

from pyspark.sql import functions as F

from estimark.plans import sessions as S
from estimark.plans import text as T


def test_transition_probabilities_sum_to_one(spark, sf01, odd):
    for data in (sf01, odd):
        m = S.session_transition_model(spark, data)
        sums = m.where("kind = 'transition'").groupBy("state", "action").agg(F.sum("p").alias("s")).collect()
        assert all(abs(r.s - 1) < 1e-12 for r in sums)
        assert abs(m.where("kind = 'start'").agg(F.sum("p")).first()[0] - 1) < 1e-12


def test_one_terminal_per_episode(spark, odd):
    t = S.session_log_ingest(spark, odd)
    bad = t.where(F.col("next_state").isin("paid", "exit")).groupBy("episode_id").count().where("count > 1")
    assert bad.count() == 0


def test_policy_value_bellman(spark, sf01):
    model, rew, _, _ = S._mdp(spark, sf01)
    vals = {(r.mode, r.state): r.value for r in S.session_policy_value(spark, sf01).collect()}
    for mode in ("max", "soft"):
        v = {s: vals.get((mode, s), 0.0) for s in S.STATES}
        q = {}
        for (s, a), lst in model.items():
            if s in S.TERMINAL:
                continue
            q.setdefault(s, []).append(rew.get((s, a), 0.0) + 0.9 * sum(p * v.get(n, 0.0) for n, p in lst))
        for s, qs in q.items():
            rhs = max(qs) if mode == "max" else math.log(sum(math.exp(x) for x in qs))
            assert abs(v[s] - rhs) < 1e-8


def test_question_features_symmetric(spark, sf01):
    from estimark.sources.tables import read_table
    a = T.duplicate_question_features(spark, sf01)
    assert a.where("common_words > total_words").count() == 0
    assert a.where("jaccard < 0 OR jaccard > 1").count() == 0


def test_context_rows_equal_tokens(spark, sf01):
    n_tok = T.tokens_frame(spark, sf01).agg(F.sum(F.size("tokens"))).first()[0]
    c = T.context_pairs(spark, sf01)
    assert c.count() == n_tok
    assert c.where(F.size("context") != 4).count() == 0
