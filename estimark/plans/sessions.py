"""Logged sessions as a Markov decision process: transitions, returns, features, values and occupancy.

Row-level work (ordering steps, next states, discounted sums) runs in Spark;
windows are partitioned by episode, whose length is bounded by the session
itself.  The empirical process is a table over (state, action, next state),
whose size is fixed by the page and action vocabularies, so Bellman backups
and occupancy recursions run on that small aggregated table.
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estimark.sources.tables import read_table

# Page states of the session logs (paid and exit end a session).
STATES = ("home", "search", "listing", "item", "reviews", "cart", "checkout", "paid", "help", "account", "promo",
          "exit")
TERMINAL = ("paid", "exit")
GAMMA = 0.9


def validate_steps(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(transitions of consistent episodes, quarantined rows of conflicting episodes)."""
    rows = raw.dropDuplicates()
    conflict = rows.groupBy("episode_id", "step").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1") \
        .select("episode_id").distinct()
    bad = rows.join(conflict, "episode_id", "left_semi").withColumn("reason", F.lit("conflicting rows for a step"))
    good = rows.join(conflict, "episode_id", "left_anti")
    w = Window.partitionBy("episode_id").orderBy("step")
    nxt_step, nxt_state = F.lead("step").over(w), F.lead("state").over(w)
    reward = F.coalesce(F.col("reward"), F.lit(0.0))
    nxt = F.when(nxt_step.isNull(), F.when(reward > 0, F.lit("paid")).otherwise(F.lit("exit"))) \
        .when(nxt_step == F.col("step") + 1, nxt_state)
    out = good.select("episode_id", "step", "user_id", "cohort", "state", "action", nxt.alias("next_state"),
                      reward.alias("reward"))
    return out, bad


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_steps(read_table(spark, data_dir, "episode_steps"))[0]


def session_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered transitions with next states; gaps leave the next state null."""
    return transitions(spark, data_dir)


def run_session_log_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    t, bad = validate_steps(read_table(spark, data_dir, "episode_steps"))
    t.write.mode("overwrite").parquet(os.path.join(out_dir, "transitions"))
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return {"written": spark.read.parquet(os.path.join(out_dir, "transitions")).count(),
            "quarantined_episodes": bad.select("episode_id").distinct().count()}


def session_transition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical P(next state | state, action) and the start-state distribution."""
    t = transitions(spark, data_dir)
    tr = t.where(F.col("next_state").isNotNull()).groupBy("state", "action", "next_state").agg(
        F.count(F.lit(1)).alias("count"))
    tr = tr.withColumn("p", F.col("count") / F.sum("count").over(Window.partitionBy("state", "action")))
    st = t.where(F.col("step") == 0).groupBy("state").agg(F.count(F.lit(1)).alias("count"))
    tot = st.agg(F.sum("count")).first()[0] or 0
    st = st.select(F.lit("start").alias("kind"), "state", F.lit(None).cast("string").alias("action"),
                   F.lit(None).cast("string").alias("next_state"), "count",
                   (F.col("count") / F.lit(float(tot))).alias("p"))
    return tr.select(F.lit("transition").alias("kind"), "state", "action", "next_state",
                     F.col("count").cast("long").alias("count"), "p").unionByName(
        st.withColumn("count", F.col("count").cast("long")))


def session_discounted_returns(spark: SparkSession, data_dir: str, gamma: float = GAMMA) -> DataFrame:
    """Discounted return per episode, averaged overall and by start state."""
    t = transitions(spark, data_dir)
    ep = t.groupBy("episode_id").agg(
        F.sum(F.pow(F.lit(gamma), F.col("step")) * F.col("reward")).alias("ret"),
        F.max(F.when(F.col("step") == 0, F.col("state"))).alias("start"))
    ep = ep.withColumn("start_state", F.coalesce("start", F.lit("unknown")))
    by = ep.groupBy("start_state").agg(F.count(F.lit(1)).alias("n_episodes"), F.avg("ret").alias("mean_return"),
                                       F.max("ret").alias("max_return"))
    allr = ep.agg(F.lit("ALL").alias("start_state"), F.count(F.lit(1)).alias("n_episodes"),
                  F.avg("ret").alias("mean_return"), F.max("ret").alias("max_return"))
    return by.unionByName(allr).select("start_state", F.col("n_episodes").cast("long").alias("n_episodes"),
                                       "mean_return", "max_return")


def session_feature_expectations(spark: SparkSession, data_dir: str, gamma: float = GAMMA) -> DataFrame:
    """Mean discounted visits of each page state per cohort of episodes."""
    t = transitions(spark, data_dir)
    n_ep = t.groupBy("cohort").agg(F.count_distinct("episode_id").alias("n_episodes"))
    visits = t.groupBy("cohort", "state").agg(F.sum(F.pow(F.lit(gamma), F.col("step"))).alias("s"))
    grid = n_ep.select("cohort", "n_episodes", F.explode(F.array(*[F.lit(s) for s in STATES])).alias("state"))
    return grid.join(visits, ["cohort", "state"], "left").select(
        "cohort", "state", (F.coalesce(F.col("s"), F.lit(0.0)) / F.col("n_episodes")).alias("expectation"),
        F.col("n_episodes").cast("long").alias("n_episodes"))


def _mdp(spark: SparkSession, data_dir: str):
    """Small aggregated process: {(s, a): ([(s', p)], r)} and the behaviour policy."""
    t = transitions(spark, data_dir)
    tr = t.where(F.col("next_state").isNotNull()).groupBy("state", "action", "next_state") \
        .agg(F.count(F.lit(1)).alias("c")).collect()
    rew = {(r["state"], r["action"]): r["r"] for r in
           t.groupBy("state", "action").agg(F.avg("reward").alias("r"), F.count(F.lit(1)).alias("n")).collect()}
    cnt = {(r["state"], r["action"]): r["n"] for r in
           t.groupBy("state", "action").agg(F.count(F.lit(1)).alias("n")).collect()}
    model: dict = {}
    for r in tr:
        model.setdefault((r["state"], r["action"]), []).append((r["next_state"], r["c"]))
    for key, lst in model.items():
        tot = sum(c for _, c in lst)
        model[key] = [(s, c / tot) for s, c in lst]
    return model, rew, cnt, t


def session_policy_value(spark: SparkSession, data_dir: str, gamma: float = GAMMA, tol: float = 1e-10) -> DataFrame:
    """Greedy and soft Bellman values of the empirical session process."""
    model, rew, _, _ = _mdp(spark, data_dir)
    states = sorted({s for s, _ in model} | {n for lst in model.values() for n, _ in lst})
    rows = []
    for mode in ("max", "soft"):
        v = {s: 0.0 for s in states}
        for _ in range(100000):
            q = {}
            for (s, a), lst in model.items():
                if s in TERMINAL:
                    continue
                q.setdefault(s, {})[a] = rew.get((s, a), 0.0) + gamma * sum(p * v.get(n, 0.0) for n, p in lst)
            new = dict(v)
            for s, qa in q.items():
                vals = np.array(list(qa.values()))
                new[s] = float(vals.max()) if mode == "max" else float(vals.max() + math.log(np.exp(vals - vals.max()).sum()))
            for s in TERMINAL:
                new[s] = 0.0
            delta = max(abs(new[s] - v[s]) for s in states)
            v = new
            if delta < tol:
                break
        for s, qa in sorted(q.items()):
            best = sorted(qa.items(), key=lambda x: (-x[1], x[0]))[0]
            rows.append((mode, s, v[s], best[0], float(best[1])))
    return spark.createDataFrame(rows, "mode string, state string, value double, best_action string, best_q double")


def session_state_occupancy(spark: SparkSession, data_dir: str, horizon: int = 20, gamma: float = GAMMA) -> DataFrame:
    """Expected discounted visits per state over 20 steps under the logged behaviour policy."""
    model, _, cnt, t = _mdp(spark, data_dir)
    starts = {r["state"]: r["c"] for r in t.where(F.col("step") == 0).groupBy("state")
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    tot = sum(starts.values())
    d = {s: c / tot for s, c in starts.items()}
    per_state: dict = {}
    for (s, a), n in cnt.items():
        per_state[s] = per_state.get(s, 0) + n
    occ: dict = {}
    for step in range(horizon):
        for s, m in d.items():
            occ[s] = occ.get(s, 0.0) + gamma ** step * m
        nxt: dict = {}
        for s, m in d.items():
            if s in TERMINAL or m == 0:
                continue
            for (s0, a), lst in model.items():
                if s0 != s:
                    continue
                pi = cnt.get((s, a), 0) / per_state[s]
                for n, p in lst:
                    nxt[n] = nxt.get(n, 0.0) + m * pi * p
        d = nxt
    return spark.createDataFrame(sorted(occ.items()), "state string, occupancy double")


def session_margin_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward weights in [0, 1] maximising the expert cohort's feature advantage over novices."""
    fe = session_feature_expectations(spark, data_dir)
    e = fe.where(F.col("cohort") == "expert").select("state", F.col("expectation").alias("e"))
    n = fe.where(F.col("cohort") == "novice").select("state", F.col("expectation").alias("nv"))
    j = e.join(n, "state", "full").select("state", (F.coalesce("e", F.lit(0.0)) - F.coalesce("nv", F.lit(0.0)))
                                          .alias("diff"))
    j = j.withColumn("weight", F.when(F.col("diff") > 0, 1.0).otherwise(0.0))
    margin = j.agg(F.sum(F.col("weight") * F.col("diff"))).first()[0]
    return j.withColumn("margin", F.lit(margin))
