"""Learned jobs on the trace: telling machines from people, and predicting the next location.

Features are per-user aggregates computed with built-in expressions; training uses Spark ML, so
both the features and the model fit run distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.functions import day_of, seconds_of_minute

FEATURES = [
    "slots_log",
    "locations",
    "top_share",
    "entropy",
    "days",
    "slots_per_day",
    "share_on_minute",
    "gap_cv",
    "gap_mode_share",
    "night_share",
    "weekend_share",
    "hours_of_day",
]


def user_features(trace: DataFrame) -> DataFrame:
    """Behavior features per user: volume, spread over places, regularity of reporting."""
    w = Window.partitionBy("USER_ID").orderBy("START_TIME_LOCAL")
    t = trace.withColumn("_gap", F.timestamp_diff("SECOND", F.lag("START_TIME_LOCAL").over(w), F.col("START_TIME_LOCAL")))
    h = F.hour("START_TIME_LOCAL")
    dow = F.dayofweek(day_of("START_TIME_LOCAL"))
    base = t.groupBy("USER_ID").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(day_of("START_TIME_LOCAL")).alias("days"),
        F.avg((seconds_of_minute("START_TIME_LOCAL") == 0).cast("double")).alias("_on00"),
        F.avg(F.col("_gap").cast("double")).alias("_gap_mean"),
        F.stddev_pop(F.col("_gap").cast("double")).alias("_gap_sd"),
        F.avg(((h >= 22) | (h < 6)).cast("double")).alias("night_share"),
        F.avg(((dow == 1) | (dow == 7)).cast("double")).alias("weekend_share"),
        F.count_distinct(h).alias("hours_of_day"),
    )
    per_loc = trace.groupBy("USER_ID", "LATITUDE", "LONGITUDE").agg(F.count(F.lit(1)).alias("_c"))
    wl = Window.partitionBy("USER_ID")
    per_loc = per_loc.withColumn("_t", F.sum("_c").over(wl))
    locs = per_loc.groupBy("USER_ID").agg(
        F.count(F.lit(1)).alias("locations"),
        (F.max("_c") / F.first("_t")).alias("top_share"),
        F.sum((F.col("_c") / F.col("_t")) * F.log2(F.col("_t") / F.col("_c"))).alias("entropy"),
    )
    gaps = t.where(F.col("_gap").isNotNull()).groupBy("USER_ID", "_gap").agg(F.count(F.lit(1)).alias("_gc"))
    gap_mode = gaps.groupBy("USER_ID").agg((F.max("_gc") / F.sum("_gc")).alias("gap_mode_share"))
    out = base.join(locs, "USER_ID").join(gap_mode, "USER_ID", "left")
    return out.select(
        "USER_ID",
        F.log1p("_n").alias("slots_log"),
        F.col("locations").cast("double").alias("locations"),
        "top_share",
        "entropy",
        F.col("days").cast("double").alias("days"),
        (F.col("_n") / F.col("days")).alias("slots_per_day"),
        F.greatest("_on00", 1 - F.col("_on00")).alias("share_on_minute"),
        F.coalesce(F.col("_gap_sd") / F.col("_gap_mean"), F.lit(0.0)).alias("gap_cv"),
        F.coalesce("gap_mode_share", F.lit(0.0)).alias("gap_mode_share"),
        "night_share",
        "weekend_share",
        F.col("hours_of_day").cast("double").alias("hours_of_day"),
    )


def m2m_scores(features: DataFrame, labels: DataFrame, holdout_modulo: int = 5, seed: int = 11) -> DataFrame:
    """Train on labeled users outside the hold-out and score the labeled hold-out users.

    ``labels`` has USER_ID and LABEL (1 for machines, 0 for people). Users whose USER_ID modulo
    ``holdout_modulo`` is 0 are held out of training. Returns USER_ID, P_M2M and LABEL.
    """
    data = features.join(labels, "USER_ID")
    held_out = F.pmod(F.col("USER_ID"), F.lit(holdout_modulo)) == 0
    train, test = data.where(~held_out), data.where(held_out)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_features"),
            GBTClassifier(featuresCol="_features", labelCol="LABEL", maxIter=30, maxDepth=2, seed=seed),
        ]
    ).fit(train.withColumn("LABEL", F.col("LABEL").cast("double")))
    scored = model.transform(test.withColumn("LABEL", F.col("LABEL").cast("double")))
    return scored.select(
        "USER_ID",
        vector_to_array("probability")[1].alias("P_M2M"),
        F.col("LABEL").cast("int").alias("LABEL"),
    )


MODELS = ("stay", "user_markov", "pooled_markov")


def _consecutive_pairs(trace: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Trace rows with the previous row of the same user, when it is at most the gap earlier."""
    w = Window.partitionBy("USER_ID").orderBy("START_TIME_LOCAL")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(max_gap_minutes))
    return (
        trace.withColumn("_pt", F.lag("START_TIME_LOCAL").over(w))
        .withColumn("_plat", F.lag("LATITUDE").over(w))
        .withColumn("_plon", F.lag("LONGITUDE").over(w))
        .where(F.col("_pt").isNotNull() & (F.col("START_TIME_LOCAL") <= F.col("_pt") + gap))
    )


def _fit(pairs: DataFrame, model: str, min_support: int) -> DataFrame | None:
    """Most frequent next location per (user or all users, previous location); stay wins ties."""
    if model == "stay":
        return None
    keys = ["USER_ID"] if model == "user_markov" else []
    counts = pairs.groupBy(*keys, "_plat", "_plon", "LATITUDE", "LONGITUDE").agg(F.count(F.lit(1)).alias("_c"))
    stay = F.col("LATITUDE").eqNullSafe(F.col("_plat")) & F.col("LONGITUDE").eqNullSafe(F.col("_plon"))
    w = Window.partitionBy(*keys, "_plat", "_plon").orderBy(
        F.col("_c").desc(), stay.desc(), F.col("LATITUDE").asc(), F.col("LONGITUDE").asc_nulls_last()
    )
    return (
        counts.where((F.col("_c") >= min_support) | stay)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*keys, "_plat", "_plon", F.col("LATITUDE").alias("_blat"), F.col("LONGITUDE").alias("_blon"))
    )


def _predict(pairs: DataFrame, best: DataFrame | None, model: str) -> DataFrame:
    if best is None:
        return pairs.withColumn("PRED_LATITUDE", F.col("_plat")).withColumn("PRED_LONGITUDE", F.col("_plon"))
    keys = [pairs._plat.eqNullSafe(best._plat), pairs._plon.eqNullSafe(best._plon)]
    if model == "user_markov":
        keys.append(pairs.USER_ID == best.USER_ID)
    j = pairs.join(best, keys, "left").select(pairs["*"], "_blat", "_blon")
    has_model = F.col("_blat").isNotNull()
    return j.withColumn("PRED_LATITUDE", F.when(has_model, F.col("_blat")).otherwise(F.col("_plat"))).withColumn(
        "PRED_LONGITUDE", F.when(has_model, F.col("_blon")).otherwise(F.col("_plon"))
    )


def _accuracy(pred: DataFrame) -> float:
    hit = F.col("PRED_LATITUDE").eqNullSafe(F.col("LATITUDE")) & F.col("PRED_LONGITUDE").eqNullSafe(F.col("LONGITUDE"))
    value = pred.agg(F.avg(hit.cast("double"))).first()[0]
    return -1.0 if value is None else float(value)


def choose_next_location_model(
    pairs: DataFrame, test_from: dt.datetime, validation_days: int = 7, min_support: int = 2
) -> str:
    """The candidate with the best accuracy on the last training days, fitted on the days before.

    Staying at the previous location is a candidate, so a transition model is only chosen when
    it did better on data it was not fitted on. Ties go to the simpler candidate.
    """
    start = F.lit(test_from - dt.timedelta(days=validation_days)).cast("timestamp_ntz")
    end = F.lit(test_from).cast("timestamp_ntz")
    fit = pairs.where(F.col("START_TIME_LOCAL") < start)
    valid = pairs.where((F.col("START_TIME_LOCAL") >= start) & (F.col("START_TIME_LOCAL") < end))
    scores = {m: _accuracy(_predict(valid, _fit(fit, m, min_support), m)) for m in MODELS}
    return max(MODELS, key=lambda m: (scores[m], -MODELS.index(m)))


def next_location_predictions(
    trace: DataFrame, test_from: dt.datetime, max_gap_minutes: int = 60, min_support: int = 2
) -> DataFrame:
    """Predict the location of each test row that follows a row of its user within the gap.

    Candidates are: stay at the previous location; each user's own first-order transitions;
    transitions pooled over all users (locations are shared cells). The candidate chosen on the
    last training week is refitted on all rows before ``test_from`` and applied to later rows,
    using only the previous row of each test row.
    """
    pairs = _consecutive_pairs(trace, max_gap_minutes)
    boundary = F.lit(test_from).cast("timestamp_ntz")
    train = pairs.where(F.col("START_TIME_LOCAL") < boundary)
    test = pairs.where(F.col("START_TIME_LOCAL") >= boundary)
    model = choose_next_location_model(train, test_from, min_support=min_support)
    pred = _predict(test, _fit(train, model, min_support), model)
    return pred.select("USER_ID", "START_TIME_LOCAL", "PRED_LATITUDE", "PRED_LONGITUDE")
