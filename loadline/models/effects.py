"""Estimate additive person and task name effects on daily hours using ridge regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize, materialize_with_metrics
from loadline.operators.joins import lookup, union_all
from loadline.operators.linear import conjugate_gradient


def fit_person_task_effects(
    daily_totals: DataFrame, penalty: float = 20.0, tolerance: float = 0.005
) -> DataFrame:
    """Fit an ``effect`` per person and per task name, modelling hours as the mean plus both.

    The objective is the sum of squared errors plus ``penalty`` times the sum of squared effects.
    Person effects have a closed form given the task effects, so only the latter are solved for.
    That system is diagonally dominant by a margin of at least ``penalty``, so a residual below
    ``penalty * tolerance`` guarantees that each effect is accurate to ``tolerance`` hours.
    """
    days, excess = F.col("days"), F.col("excess")
    pair_totals, metrics = materialize_with_metrics(
        daily_totals.groupBy("user_name", F.col("task_name").alias("key")).agg(
            F.count("*").alias("days"), F.sum("actual_hours").alias("hours")
        ),
        mean=F.sum("hours") / F.sum(days),
    )
    base_hours = F.lit(metrics["mean"]).cast("double")
    pair_totals = pair_totals.withColumn("excess", F.col("hours") - days * base_hours)
    weight = F.sum(days) + penalty

    def with_person_effect(df: DataFrame) -> DataFrame:
        """Add ``share``, each person's closed-form ridge effect fitted to ``excess``."""
        person_effects = df.groupBy("user_name").agg(
            (F.sum(excess) / weight).alias("share"), weight.alias("weight")
        )
        return lookup(df, person_effects, ["user_name"], "inner")

    residual_sum = F.sum(excess - days * F.col("share"))

    def matvec(vector: DataFrame) -> DataFrame:
        joined = lookup(pair_totals, vector, ["key"], "inner").withColumn(
            "excess", days * F.col("value")
        )
        by_name = with_person_effect(joined).groupBy("key")
        return by_name.agg((residual_sum + penalty * F.max("value")).alias("value"))

    system = materialize(
        with_person_effect(pair_totals)
        .groupBy("key")
        .agg(
            residual_sum.alias("target"),
            (weight - F.sum(days * (days / F.col("weight")))).alias("diagonal"),
        )
    )
    solved = lookup(
        pair_totals, conjugate_gradient(system, matvec, penalty * tolerance), ["key"]
    )
    effects = {
        "person": ("user_name", F.sum(excess - days * F.col("value")) / weight),
        "task": ("key", F.max("value")),
    }
    return union_all(
        solved.groupBy(F.lit(kind).alias("kind"), F.col(name_col).alias("name")).agg(
            F.sum(days).alias("days"),
            base_hours.alias("base_hours"),
            effect.alias("effect"),
        )
        for kind, (name_col, effect) in effects.items()
    )
