"""Cluster users into work roles using k-means on their share of hours per service."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.folders import cached, materialize, materialize_with_metrics
from loadline.functions.aggregates import deterministic_sum
from loadline.functions.hours import hours_or_null
from loadline.operators.joins import lookup
from loadline.operators.ordering import with_offsets
from loadline.session import run_concurrently

_ROWS_PER_TASK = 1_000_000


def cluster_work_roles(
    entries: DataFrame, num_roles: int = 6, restarts: int = 6
) -> DataFrame:
    """Return each user's total ``hours`` and ``cluster``, numbered from 0 to ``num_roles - 1``.

    K-means can converge to a poor local optimum, so the lowest-cost of ``restarts`` runs is used.
    """
    hours = hours_or_null()
    service_hours, metrics = materialize_with_metrics(
        entries.filter(
            F.col("user_name").isNotNull() & F.col("service_code").isNotNull()
        )
        .filter(hours > 0)
        .groupBy("user_name", "service_code")
        .agg(deterministic_sum(hours).alias("hours")),
        rows=F.count("*"),
    )
    if not metrics["rows"]:
        return service_hours.select("user_name", "hours", F.lit(0).alias("cluster"))

    # Initial centroids are sampled, so partitioning and row order must depend only on the data.
    num_partitions = math.ceil(metrics["rows"] / _ROWS_PER_TASK) + 1
    profiles = (
        _build_profile_vectors(service_hours)
        .repartition(num_partitions, "user_name")
        .sortWithinPartitions("user_name")
    )
    estimators = [
        KMeans(k=num_roles, seed=seed, predictionCol="cluster")
        for seed in range(restarts)
    ]
    with cached(profiles):
        profiles.count()
        models = run_concurrently(
            entries.sparkSession, [partial(e.fit, profiles) for e in estimators]
        )
    # Compare costs with a tolerance so floating-point noise cannot break ties between clusterings.
    min_cost = min(model.summary.trainingCost for model in models)
    best_model = next(
        m for m in models if m.summary.trainingCost <= min_cost * 1.000001 + 1e-9
    )
    return best_model.transform(profiles).select("user_name", "hours", "cluster")


def _build_profile_vectors(service_hours: DataFrame) -> DataFrame:
    """Build a sparse feature vector for each user, with one dimension per distinct service."""
    codes = service_hours.select("service_code").distinct()
    services = with_offsets(codes, [], ["service_code"], F.lit(1))
    service_index, metrics = materialize_with_metrics(services, services=F.count("*"))
    entry = F.struct(F.col("offset").cast("int").alias("axis"), "hours")
    shares = F.transform(
        "entries.hours", lambda x: F.zeroifnull(F.try_divide(x, "hours"))
    )

    @F.udf(VectorUDT(), useArrow=True)
    def to_sparse_vector(indices: list[int], values: list[float]) -> SparseVector:
        return SparseVector(metrics["services"], indices, values)

    return materialize(
        lookup(service_hours, service_index, ["service_code"], "inner")
        .groupBy("user_name")
        .agg(
            deterministic_sum(F.col("hours")).alias("hours"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .select(
            "user_name",
            "hours",
            to_sparse_vector("entries.axis", shares).alias("features"),
        )
    )
