"""Predict daily hours, including for unseen combinations of user, task name and client."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize, materialize_with_metrics
from loadline.functions.aggregates import deterministic_sum
from loadline.functions.text import task_kind, name_feature
from loadline.functions.times import time_literal
from loadline.operators.joins import lookup

# Ordered from coarse to fine: each factor is fitted to the residuals of the previous ones.
FACTORS = ("service_code", "task_kind", "user_name", "client_name", "whole_name")

_MAX_DAILY_HOURS = 24.0


@dataclass(frozen=True)
class HoursModel:
    """Additive model of ``log(1 + hours)``: an intercept plus one effect per factor.

    The log scale makes effects multiplicative and limits the impact of outliers such as a tenfold
    data entry error. Effects based on few days are shrunk towards 0, and unseen values have an
    effect of 0.
    """

    intercept: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, daily_totals: DataFrame, prior_days: float = 10.0) -> HoursModel:
        """Fit on daily totals, scanned once and aggregated to one row per factor combination."""
        clipped_hours = F.least(
            F.greatest("actual_hours", F.lit(0.0)), F.lit(_MAX_DAILY_HOURS)
        )
        days, residual = F.col("days"), F.col("left_over")
        groups, metrics = materialize_with_metrics(
            _with_name_factors(daily_totals)
            .groupBy(*FACTORS)
            .agg(
                F.count("*").alias("days"),
                deterministic_sum(F.log1p(clipped_hours)).alias("left_over"),
            ),
            mean=deterministic_sum(residual) / F.sum(days),
        )
        intercept = metrics["mean"] or 0.0
        groups = groups.withColumn("left_over", residual - days * intercept)
        effects = {}
        for factor in FACTORS:
            effect = deterministic_sum(residual) / (F.sum(days) + prior_days)
            effects[factor] = materialize(
                groups.groupBy(factor).agg(effect.alias("effect"))
            )
            groups = lookup(groups, effects[factor], [factor])
            groups = groups.withColumn(
                "left_over", residual - days * F.col("effect")
            ).drop("effect")
        return cls(intercept, effects)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_hours``. Requires the service, task name, user and client columns."""
        scored = _with_name_factors(df).withColumn("score", F.lit(self.intercept))
        for factor, effects in self.effects.items():
            score = F.col("score") + F.coalesce("effect", F.lit(0.0))
            scored = (
                lookup(scored, effects, [factor])
                .withColumn("score", score)
                .drop("effect")
            )
        hours = F.greatest(F.expm1("score"), F.lit(0.0))
        return scored.select(*df.columns, hours.alias("predicted_hours"))


def predict_holdout(daily_totals: DataFrame, holdout_start: datetime) -> DataFrame:
    """Train on the daily totals before ``holdout_start`` and predict those on or after it."""
    is_train = F.col("work_date") < time_literal(holdout_start)
    return HoursModel.fit(daily_totals.filter(is_train)).predict(
        daily_totals.filter(~is_train)
    )


def _with_name_factors(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"task_kind": task_kind("task_name"), "whole_name": name_feature("task_name")}
    )
