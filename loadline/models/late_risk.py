"""Predict the probability that a task misses its planned end date using logistic regression.

Task name, task kind and assignee are high-cardinality features, so they are target-encoded through
lookup tables. This keeps the regression at five features regardless of data size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize, materialize_with_metrics
from loadline.functions.aggregates import deterministic_sum
from loadline.functions.text import task_kind, name_feature
from loadline.functions.times import time_literal
from loadline.operators.joins import lookup
from loadline.plans.capacity import TASK_KEY_COLUMNS
from loadline.reports.progress import delay_in_days, deduplicate_assignments

FEATURES = ("name_record", "kind_record", "team_record", "team_size", "planned_length")

# Target encoding smoothing: the number of pseudo-observations at the base late rate.
PRIOR_TASKS = 10

_FOLDS = 5


def predict_late_task_risk(
    task_summaries: DataFrame, assignments: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Return ``risk`` and ``was_late`` for each task planned on or after ``holdout_start``.

    Only tasks whose planned start and actual completion precede that time are used for training.
    """
    cutoff = time_literal(holdout_start)
    is_train = (F.col("plan_start") < cutoff) & (F.col("act_complete") < cutoff)
    was_late = delay_in_days() > 0
    planned_days = F.greatest(F.datediff("plan_complete", "plan_start"), F.lit(0))
    tasks, metrics = materialize_with_metrics(
        task_summaries.filter(F.col("plan_complete").isNotNull())
        .filter(is_train | (F.col("plan_start") >= cutoff))
        .select(
            *TASK_KEY_COLUMNS,
            task_kind("task_name").alias("task_kind"),
            name_feature("task_name").alias("whole_name"),
            F.log1p(planned_days).alias("planned_length"),
            was_late.alias("was_late"),
            F.when(is_train, was_late.cast("int")).alias("label"),
            F.when(is_train, F.pmod(F.hash(*TASK_KEY_COLUMNS), _FOLDS))
            .otherwise(_FOLDS)
            .alias("fold"),
        ),
        examples=F.count("label"),
        late=F.count_if(F.col("label") == 1),
    )
    base_rate = (metrics["late"] + 1) / (metrics["examples"] + 2)
    risk = F.lit(base_rate)
    if 0 < metrics["late"] < metrics["examples"]:
        tasks = materialize(_with_features(tasks, assignments, base_rate))
        risk = _fit(tasks.filter(F.col("label").isNotNull()))
    return tasks.filter(F.col("label").isNull()).select(
        *TASK_KEY_COLUMNS, "was_late", risk.alias("risk")
    )


def _with_features(
    tasks: DataFrame, assignments: DataFrame, base_rate: float
) -> DataFrame:
    assignees = lookup(
        deduplicate_assignments(assignments), tasks, TASK_KEY_COLUMNS, "inner"
    )
    team_features = (
        _with_target_encoding(assignees, "user_name", base_rate)
        .groupBy(*TASK_KEY_COLUMNS)
        .agg(
            (deterministic_sum(F.col("record")) / F.count("*")).alias("team_record"),
            F.log1p(F.count("*")).alias("team_size"),
        )
    )
    name_encoded = _with_target_encoding(
        tasks, "whole_name", base_rate
    ).withColumnRenamed("record", "name_record")
    return (
        _with_target_encoding(name_encoded, "task_kind", base_rate)
        .withColumnRenamed("record", "kind_record")
        .join(team_features, list(TASK_KEY_COLUMNS), "left")
        .fillna(0.0, list(FEATURES))
    )


def _with_target_encoding(df: DataFrame, key: str, base_rate: float) -> DataFrame:
    """Add ``record``: the smoothed late rate of training rows with this key, minus ``base_rate``.

    Training rows are encoded out-of-fold to prevent target leakage.
    """
    fold_stats = (
        df.filter(F.col("label").isNotNull())
        .groupBy(key, F.col("fold").alias("source_fold"))
        .agg(F.sum("label").alias("late"), F.count("*").alias("examples"))
    )
    excess_late = F.sum("late") - base_rate * F.sum("examples")
    encodings = (
        fold_stats.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(_FOLDS))))
        .filter(F.col("fold") != F.col("source_fold"))
        .groupBy(key, "fold")
        .agg((excess_late / (F.sum("examples") + PRIOR_TASKS)).alias("record"))
    )
    return lookup(df, encodings, [key, "fold"])


def _fit(train: DataFrame) -> Column:
    """Fit the model and return its probability expression, rounding weights for reproducibility."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        train
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(vectors)
    log_odds = F.round(F.lit(model.intercept), 4)
    for feature, coefficient in zip(FEATURES, model.coefficients):
        log_odds += F.round(F.lit(float(coefficient)), 4) * F.col(feature)
    return 1 / (1 + F.exp(-log_odds))
