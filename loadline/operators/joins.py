"""Equi-joins that handle skewed keys.

None of them forces a broadcast: Spark broadcasts a side only if its size is under the threshold,
and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.folders import cached, materialize, materialize_all
from loadline.session import get_parallelism

TILE_ROWS = 1_000
# A key whose fan-out exceeds this factor and whose output exceeds this row count is salted into
# tiles, at most a few per task. Adaptive query execution (AQE) handles the other keys.
FAN_OUT_FACTOR = 8
FAN_OUT_ROWS = 1_000
TILES_PER_TASK = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``. The columns of ``df`` come first.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A side that was just grouped by the join key, as
    most lookup tables are, silently disables this. Adding a hash of the key to the join condition
    gives each side its own shuffle, and gives the sort a cheap prefix to compare. The hash is short
    because it is shuffled with every row and doesn't compress; the keys still determine a match.

    For an inner join, the skewed keys may be on either side.
    """
    right, condition, right_keys = _prepare_join_keys(df, lookup_df, keys, match_nulls)
    return (
        df.selectExpr("*", f"{_key_hash_sql(keys)} AS _digest")
        .join(
            right.selectExpr("*", f"{_key_hash_sql(right_keys)} AS _their_digest"),
            F.expr(f"_digest = _their_digest AND {condition}"),
            how,
        )
        .drop("_digest", "_their_digest", *right_keys)
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"(xxhash64({_quote_columns(keys)}) & 65535)"


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def _prepare_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], match_nulls: bool
) -> tuple[DataFrame, str, list[str]]:
    """Rename the join keys of ``right`` and cast them to their types in ``left``.

    Return the updated DataFrame, the SQL join condition and the new key names.
    """
    types = dict(left.dtypes)
    right_keys = [f"_their_{key}" for key in keys]
    casts = (f"CAST(`{key}` AS {types[key]}) AS `_their_{key}`" for key in keys)
    equals = "<=>" if match_nulls else "="
    condition = " AND ".join(f"`{key}` {equals} `_their_{key}`" for key in keys)
    return (
        right.selectExpr(f"* EXCEPT ({_quote_columns(keys)})", *casts),
        condition,
        right_keys,
    )


def left_join_children(
    parents: DataFrame, keys: Sequence[str], *children: DataFrame
) -> DataFrame:
    """Left-join each child table to ``parents`` in turn, using null-safe key equality.

    A key's output row count is the product of its row counts in all tables. AQE sees only the input
    of a join, and can't split the right side of a left join at all. Rows are therefore counted per
    key first, and keys with a large product are salted into tiles spread across the cluster.

    Multiple children are joined to the parents in a single shuffle. AQE can't split that either, so
    in that case a key is salted even if the skew comes from the parent rows alone.
    """
    tables = [parents, *children]
    skewed_keys = _find_skewed_keys(tables, keys)

    def join_child(df: DataFrame, child: DataFrame) -> DataFrame:
        if len(children) == 1:
            return lookup(df, child, keys, match_nulls=True)
        right, condition, right_keys = _prepare_join_keys(
            df, child, keys, match_nulls=True
        )
        return df.join(right, F.expr(condition), "left").drop(*right_keys)

    if skewed_keys is None:
        return reduce(join_child, tables)
    unskewed = (
        lookup(table, skewed_keys, keys, "left_anti", match_nulls=True)
        for table in tables
    )
    return reduce(join_child, unskewed).unionByName(
        _salted_left_join(tables, skewed_keys, keys)
    )


def _find_skewed_keys(
    tables: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame | None:
    """Return the skewed keys from :func:`_build_salt_grids`, or ``None`` if there are none.

    With a single child, only keys whose fan-out exceeds ``FAN_OUT_FACTOR`` are considered.
    """
    children = tables[1:]
    if not children:
        return None
    if len(children) == 1:
        high_fan_out = _count_rows_per_key(children, keys).filter(
            F.col("_counts")[0] > FAN_OUT_FACTOR
        )
        candidates = _materialize_if_nonempty(high_fan_out.select(*keys))
        if candidates is None:
            return None
        tables = [
            lookup(table, candidates, keys, "left_semi", match_nulls=True)
            for table in tables
        ]
    return _materialize_if_nonempty(_build_salt_grids(tables, keys))


def _materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize ``df``, computing it once. If it is empty, write nothing and return ``None``."""
    with cached(df) as cached_df:
        return None if cached_df.isEmpty() else materialize(cached_df.hint("rebalance"))


def _count_rows_per_key(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    tagged_keys = (
        table.select(*keys, F.lit(i).alias("_table")) for i, table in enumerate(tables)
    )
    counts = F.array(*(F.count_if(F.col("_table") == i) for i in range(len(tables))))
    return union_all(tagged_keys).groupBy(*keys).agg(counts.alias("_counts"))


def _row_count_columns(tables: Sequence[DataFrame]) -> list[Column]:
    return [F.greatest(F.col("_counts")[i], F.lit(1.0)) for i in range(len(tables))]


def _build_salt_grids(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the keys with a large join output, along with the dimensions of their salt grids.

    For each table, ``_counts`` holds the row count and ``_parts`` the number of salt buckets.
    """
    indices = range(len(tables))
    sizes = _row_count_columns(tables)
    output_rows = reduce(mul, sizes)
    max_tiles = TILES_PER_TASK * get_parallelism(tables[0].sparkSession)
    num_tiles = F.least(output_rows / FAN_OUT_ROWS, F.lit(max_tiles))
    # Equal-sided tiles minimize row replication. Tables smaller than one side are not split.
    sizes_desc = F.sort_array(F.array(*sizes), asc=False)
    volumes = accumulate((sizes_desc[i] for i in indices), mul)
    tile_side = F.array_max(
        F.array(*((v / num_tiles) ** (1 / n) for n, v in enumerate(volumes, 1)))
    )
    return (
        _count_rows_per_key(tables, keys)
        .filter((F.col("_counts")[0] > 0) & (output_rows > FAN_OUT_ROWS))
        .withColumn("_parts", F.array(*(F.ceil(size / tile_side) for size in sizes)))
    )


def _salted_left_join(
    tables: Sequence[DataFrame], skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join skewed keys, salting each table on its own grid axis and replicating it on the others."""
    salt_cols = [f"_axis_{i}" for i in range(len(tables))]

    def add_salt(table_index: int) -> DataFrame:
        df = lookup(tables[table_index], skewed_keys, keys, "inner", match_nulls=True)
        placeholders = skewed_keys.filter(F.col("_counts")[table_index] == 0)
        row_index = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
        salt = F.pmod(row_index, F.col("_parts")[table_index])
        return (
            union_all([df, placeholders])
            .withColumn(salt_cols[table_index], salt)
            .drop("_counts")
        )

    def replicate(df: DataFrame) -> DataFrame:
        for i, salt_col in enumerate(salt_cols):
            if salt_col not in df.columns:
                salts = F.sequence(F.lit(0), F.col("_parts")[i] - 1)
                df = df.withColumn(salt_col, F.explode(salts))
        # A nullability mismatch between the join sides would add a cast and an extra shuffle.
        salted_key = F.struct(*salt_cols, *keys).cast(
            df.select(*salt_cols, *keys).schema.toNullable()
        )
        salted = df.withColumn("_tile", salted_key).drop("_parts", *salt_cols, *keys)
        return salted.repartition(get_parallelism(df.sparkSession), "_tile")

    # Salts are assigned round-robin because duplicate rows would hash to the same bucket. This is
    # nondeterministic, so the result must be materialized.
    sides = map(replicate, materialize_all(*map(add_salt, range(len(tables)))))
    joined = reduce(lambda acc, child: acc.join(child.hint("merge"), "_tile"), sides)
    return joined.select("*", "_tile.*").drop("_tile", *salt_cols)


def count_rows_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key found on either side, with its row counts in ``lefts`` and ``rights``."""
    sides = [
        left.select(*keys, F.lit(True).alias("_is_left")),
        right.select(*keys, F.lit(False).alias("_is_left")),
    ]
    counts = F.count_if("_is_left").alias("lefts"), F.count_if(
        ~F.col("_is_left")
    ).alias("rights")
    return union_all(sides).groupBy(*keys).agg(*counts)


def salted_inner_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join on keys that may have many rows on both sides.

    Such a join has a large output rather than a large input, so AQE detects no skew. Rows are
    counted per key first. The rows of a skewed key are then salted into a grid of tiles, each with
    about ``tile_rows`` rows per side, and the tiles are spread across the cluster. Other keys use a
    single tile each and are not replicated.
    """
    left_count = F.col("lefts")
    right_count = F.col("rights")
    grid = F.ceil(left_count / tile_rows).alias("_across"), F.ceil(
        right_count / tile_rows
    ).alias("_down")
    is_skewed = (F.greatest(left_count, right_count) > tile_rows) & (
        F.least(left_count, right_count) > 0
    )
    skewed_keys = materialize(
        count_rows_by_key(left, right, keys).filter(is_skewed).select(*keys, *grid)
    )
    salted_keys = [*keys, "_across", "_down"]

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            lookup(df, skewed_keys, keys)
            .fillna(1, ["_across", "_down"])
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), salt_col))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
            .repartition(get_parallelism(df.sparkSession), *salted_keys)
        )

    salted_left = add_salt(left, "_across", "_down")
    salted_right = add_salt(right, "_down", "_across")
    return salted_left.join(salted_right.hint("merge"), salted_keys).drop(
        "_across", "_down"
    )


def find_common_members(
    pairs: DataFrame, member_col: str, **memberships: DataFrame
) -> DataFrame:
    """For each distinct pair of groups, return one row per member that belongs to both.

    The two keyword arguments are named after the key columns of ``pairs``. Each is a DataFrame with
    that key and ``member_col``; its other columns are included in the result. Only the smaller group
    of a pair is expanded, and its members are looked up in the larger one, so a very large group
    adds no extra cost.
    """
    first_key, second_key = memberships
    sized_pairs = pairs
    for key, members in memberships.items():
        sizes = members.groupBy(key).agg(F.count("*").alias(f"_size_{key}"))
        sized_pairs = lookup(sized_pairs, sizes, [key], "inner")
    first_is_smaller = F.col(f"_size_{first_key}") <= F.col(f"_size_{second_key}")

    def intersect_members(
        df: DataFrame, smaller_key: str, larger_key: str
    ) -> DataFrame:
        expanded = lookup(df, memberships[smaller_key], [smaller_key], "inner")
        return lookup(
            expanded, memberships[larger_key], [larger_key, member_col], "inner"
        )

    intersections = [
        intersect_members(sized_pairs.filter(first_is_smaller), first_key, second_key),
        intersect_members(sized_pairs.filter(~first_is_smaller), second_key, first_key),
    ]
    return union_all(intersections).drop(f"_size_{first_key}", f"_size_{second_key}")
