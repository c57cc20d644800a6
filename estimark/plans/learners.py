"""Treatment effects with machine-learned outcome models.

All predictions are cross-fitted: those for a unit come from boosted regression
trees that never saw the unit's fold.  The trees of all folds, arms and targets grow
side by side and share their passes over the data.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.operators.hypothesis import versus_control
from estimark.operators.regression_trees import Regression, fit_regressions, regression_cells, with_bins, with_predictions
from estimark.plans.experiments import adjusted_differences
from estimark.plans.program import COVARIATES, clean_persons
from estimark.plans.units import units_only

TREES, DEPTH = 15, 3
#: Share of the remaining error that every tree after the first takes away.
STEP = 0.4
#: Users whose weight the overall mean has in the usual spend of a device.
FEW = 20


def persons_with_vectors(spark: SparkSession, data_dir: str, folds: int) -> DataFrame:
    """Clean persons with known outcome and covariates, the covariates as vector ``x``."""
    p = clean_persons(spark, data_dir).dropna(subset=["re78", *COVARIATES]).select(
        "person_id", F.col("treat").cast("double").alias("treat"), "re78", *COVARIATES,
        F.pmod("person_id", F.lit(folds)).alias("fold"))
    return VectorAssembler(inputCols=COVARIATES, outputCol="x").transform(p).select(
        "person_id", "treat", "re78", "fold", "x").cache()


def _binned_persons(persons: DataFrame) -> tuple[DataFrame, int]:
    """Persons with the bins of their covariates and, as the last one, of treatment; and the number of covariates."""
    first = persons.select(F.size(vector_to_array("x"))).first()
    n = first[0] if first else 0
    rows = persons.select("person_id", "treat", "re78", "fold", F.col("treat").cast("int").alias("group"),
                          *[vector_to_array("x")[i].alias(f"x{i}") for i in range(n)])
    names = [f"x{i}" for i in range(n)]
    return with_bins(rows, names, []).drop(*names).withColumn(f"bin{n}", F.col("group")).persist(), n


def program_person_effects(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Each person's predicted earnings with and without the programme, and the gain by three learners.

    ``effect_t`` compares separate models of treated and untreated persons,
    ``effect_s`` one model with treatment switched on and off, and ``effect_x``
    models the gain itself in each arm and weighs both by the treated share.
    """
    data, n = _binned_persons(persons_with_vectors(spark, data_dir, folds))
    share = data.agg(F.avg("treat")).first()[0]
    cells = regression_cells(data, n + 1, ["re78"])
    # treatment is the last column; within an arm it is the same for all and never splits
    model = lambda f, arm, start=None: Regression(DEPTH, STEP, f, group=arm, columns=tuple(range(n + 1)), start=start)
    every = range(folds)
    fitted = fit_regressions(cells, [model(f, arm) for arm in (0, 1, None) for f in every], TREES)
    mu0, mu1, own = (fitted[i:i + folds] for i in range(0, 3 * folds, folds))
    # a treated person gains what mu0 leaves over; for others it is the loss that mu1 leaves over
    gains = fit_regressions(cells, [model(f, 1, mu0[f]) for f in every] + [model(f, 0, mu1[f]) for f in every], TREES)
    cells.unpersist()
    found = with_predictions(data, n + 1, {"mu0": mu0, "mu1": mu1, "own0": own, "own1": own, "tau1": gains[:folds], "loss0": gains[folds:]},
                             {"own0": {n: 0}, "own1": {n: 1}})
    return found.select(
        "person_id", F.col("treat").cast("int").alias("treat"), "mu0", "mu1",
        (F.col("mu1") - F.col("mu0")).alias("effect_t"), (F.col("own1") - F.col("own0")).alias("effect_s"),
        (-share * F.col("loss0") + (1 - share) * F.col("tau1")).alias("effect_x"))


def mean_person_effects(effects: DataFrame) -> DataFrame:
    """One row: the mean of each learner's effect."""
    return effects.agg(*[F.avg(c).alias(c) for c in ("effect_t", "effect_s", "effect_x")])


def program_double_ml_effect(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Programme effect from residuals of earnings and take-up, both predicted from covariates."""
    data, n = _binned_persons(persons_with_vectors(spark, data_dir, folds))
    cells = regression_cells(data.drop(f"bin{n}").withColumn("group", F.lit(0)), n, ["re78", "treat"])
    fitted = fit_regressions(cells, [Regression(DEPTH, STEP, f, target=target, columns=tuple(range(n)))
                                     for target in (0, 1) for f in range(folds)], TREES)
    cells.unpersist()
    rows = with_predictions(data, n + 1, {"y_hat": fitted[:folds], "d_hat": fitted[folds:]}).select(
        "re78", "treat", (F.col("re78") - F.col("y_hat")).alias("y"), (F.col("treat") - F.col("d_hat")).alias("d"))
    s = rows.agg(F.count("*").alias("n"), F.var_samp("y").alias("vy"), F.var_samp("d").alias("vd"),
                 F.covar_samp("y", "d").alias("c"), F.var_samp("re78").alias("v_re78"), F.var_samp("treat").alias("v_treat"))
    slope = F.col("c") / F.col("vd")
    return s.select(slope.alias("estimate"),
                    F.sqrt((F.col("vy") / F.col("vd") - slope * slope) / (F.col("n") - 2)).alias("std_error"), "n",
                    (1 - F.col("vy") / F.col("v_re78")).alias("r2_outcome"),
                    (1 - F.col("vd") / F.col("v_treat")).alias("r2_treatment"))


def usual_values(rows: DataFrame, by: list[str], kind: str, value: str, folds: int) -> DataFrame:
    """Per ``by`` and ``kind``: columns usual0, usual1 and so on, the mean ``value`` outside that fold.

    Means of rare kinds are drawn towards the mean of all kinds.
    """
    other = [F.col("fold") != f for f in range(folds)]
    sums = rows.groupBy(*by, kind).agg(*[F.sum(F.when(o, F.col(value)).otherwise(0.0)).alias(f"s{f}") for f, o in enumerate(other)],
                                       *[F.count_if(o).alias(f"n{f}") for f, o in enumerate(other)])
    means = sums.groupBy(*by).agg(*[F.coalesce(F.try_divide(F.sum(f"s{f}"), F.sum(f"n{f}")), F.lit(0.0)).alias(f"mean{f}")
                                    for f in range(folds)])
    return sums.join(means, by).select(*by, kind, *[
        ((F.col(f"s{f}") + FEW * F.col(f"mean{f}")) / (F.col(f"n{f}") + FEW)).alias(f"usual{f}") for f in range(folds)])


def experiment_ml_adjusted_effect(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Spend effect of every variant, adjusted for spend predicted from pre-test spend and device.

    Trees see a device as its users' usual spend in the other folds, so any number of devices counts.
    """
    units = units_only(spark, data_dir).where("value is not null")
    pairs = versus_control(units, ["experiment"], "variant", "control")
    rows = pairs.select("experiment", "variant", "t", "value", F.coalesce("pre_value", F.lit(-1.0)).alias("pre"),
                        F.coalesce("segment", F.lit("")).alias("device"), F.pmod("user_id", F.lit(folds)).alias("fold"))
    rows = rows.join(usual_values(rows, ["experiment", "variant"], "device", "value", folds), ["experiment", "variant", "device"])
    pairs = [tuple(r) for r in rows.select("experiment", "variant").distinct().collect()]
    number = spark.createDataFrame([(*pair, i) for i, pair in enumerate(pairs)], "experiment string, variant string, group int")
    names = ["pre", *(f"usual{f}" for f in range(folds))]
    rows = with_bins(rows.join(F.broadcast(number), ["experiment", "variant"]), names, ["experiment", "variant"]).select(
        "experiment", "variant", "t", "value", "group", (F.col("group") * folds + F.col("fold")).cast("long").alias("fold"),
        *(f"bin{i}" for i in range(len(names)))).persist()
    cells = regression_cells(rows, len(names), ["value"])
    fitted = fit_regressions(cells, [Regression(DEPTH, STEP, i * folds + f, group=i, columns=(0, 1 + f))
                                     for i in range(len(pairs)) for f in range(folds)], TREES) if pairs else []
    cells.unpersist()
    predicted = with_predictions(rows, len(names), {"g": fitted}).persist()
    found = adjusted_differences(predicted, "g")
    predicted.unpersist()
    return spark.createDataFrame(
        [(*key, *values) for key, values in found.items()],
        "experiment string, variant string, estimate double, std_error double, unadjusted_diff double, "
        "unadjusted_error double, n_units bigint")
