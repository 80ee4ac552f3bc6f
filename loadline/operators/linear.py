"""Solver for large symmetric positive definite systems, with vectors stored as DataFrames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.folders import materialize_with_metrics

MAX_ITERATIONS = 2_000


def conjugate_gradient(
    system: DataFrame, matvec: Callable[[DataFrame], DataFrame], max_residual: float
) -> DataFrame:
    """Solve for the ``value`` of each ``key`` until no absolute residual exceeds ``max_residual``.

    For each key, ``system`` holds the right-hand side (``target``) and a positive estimate of the
    matrix ``diagonal``, used as a preconditioner. ``matvec`` multiplies the matrix by a vector given
    as a DataFrame of ``key`` and ``value``.

    Uses the variant of Chronopoulos and Gear (1989), which computes all inner products of an
    iteration together. Each iteration is therefore one Spark job that returns three scalars.
    """
    residual = F.col("residual")
    preconditioned = F.col("residual") / F.col("diagonal")
    zeros = dict.fromkeys(("value", "direction", "image"), F.lit(0.0))
    state = system.withColumnRenamed("target", "residual").withColumns(zeros)
    prev_energy, prev_alpha = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        product = matvec(state.select("key", preconditioned.alias("value")))
        state, metrics = materialize_with_metrics(
            state.join(product.withColumnRenamed("value", "product"), "key"),
            worst=F.max(F.abs(residual)),
            energy=F.sum(residual * preconditioned),
            curvature=F.sum(F.col("product") * preconditioned),
        )
        if metrics["worst"] is None or metrics["worst"] <= max_residual:
            return state.select("key", "value")
        if not metrics["curvature"] > 0:
            raise ValueError("the system is not positive definite, or not finite")
        beta = metrics["energy"] / prev_energy
        alpha = metrics["energy"] / (
            metrics["curvature"] - beta * metrics["energy"] / prev_alpha
        )
        prev_energy, prev_alpha = metrics["energy"], alpha
        direction = preconditioned + beta * F.col("direction")
        direction_product = F.col("product") + beta * F.col("image")
        state = state.withColumns(
            {
                "direction": direction,
                "image": direction_product,
                "value": F.col("value") + alpha * direction,
                "residual": residual - alpha * direction_product,
            }
        ).drop("product")
    raise RuntimeError(f"no solution within {MAX_ITERATIONS} steps")
