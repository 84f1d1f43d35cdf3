"""Running sums over a total order without one giant window.

A window with an ORDER BY and no PARTITION BY moves every row into one
task.  Instead the order is cut into ranges at explicit bounds, each range is
summed on its own, the small table of range totals is accumulated, and each
row adds its range's offset to its running sum inside the range.  Hot values of
a leading key column do not pile up, because the ranges split on the whole
composite order.

The bounds are quantiles of a bounded sample: the keys with the smallest
hashes.  They depend on the data alone, so every part of a plan that asks for
a row's range gets the same answer, also when Spark computes the rows again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Sampled keys for each range; more make the ranges more even.
SAMPLES_PER_RANGE = 30


def default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_ranges(df: DataFrame, key: str, n_ranges: int, out: str = "_bucket") -> DataFrame:
    """Add the range (0 to ``n_ranges - 1``) that the struct column ``key`` falls in."""
    if n_ranges == 1:
        return df.withColumn(out, F.lit(0))
    sample = df.select(key).orderBy(F.xxhash64(key), key).limit(SAMPLES_PER_RANGE * n_ranges)
    quantiles = F.transform(
        F.sequence(F.lit(1), F.lit(n_ranges - 1)),
        lambda i: F.get(F.col("_s"), F.floor(i * F.size("_s") / n_ranges).cast("int")),
    )
    bounds = sample.agg(F.array_sort(F.collect_list(key)).alias("_s")).select(quantiles.alias("_b"))
    # Binary search for the number of bounds up to the key.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range((n_ranges - 1).bit_length()))])
    further = lambda at, step: (at + step < n_ranges) & (F.get(F.col("_bounds"), at + step - 1) <= F.col(key))
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(further(at, step), at + step).otherwise(at))
    return df.withColumn("_bounds", bounds.scalar()).withColumn(out, found).drop("_bounds")


def running_totals(
    df: DataFrame,
    order: Sequence,
    values: Mapping[str, Column],
    scope: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Add, for each name in ``values``, ``before_<name>`` (the sum over rows
    that come earlier in ``order`` within the same ``scope``) and
    ``total_<name>`` (the sum over the whole scope).

    ``order`` must be a total order within each scope (no ties), given as
    column names or expressions, all ascending with nulls first.
    """
    n = n_buckets or default_buckets(df)
    scope, val_names = list(scope), list(values)
    key = F.struct(*scope, *[(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)])
    keyed = df.select("*", *[values[v].cast("long").alias(f"_v_{v}") for v in val_names], key.alias("_key"))
    ranged = with_ranges(keyed, "_key", n)

    within = Window.partitionBy("_bucket", *scope).orderBy("_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inner = ranged.select(
        "*",
        *[(F.sum(f"_v_{v}").over(within) - F.col(f"_v_{v}")).alias(f"_in_{v}") for v in val_names],
    )

    # One row per (range, scope): a table no larger than ranges + scopes.
    per_bucket = ranged.groupBy("_bucket", *scope).agg(
        *[F.sum(f"_v_{v}").alias(f"_b_{v}") for v in val_names]
    )
    ahead = Window.partitionBy(*scope).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*scope)
    per_bucket = per_bucket.select(
        "_bucket",
        *scope,
        *[(F.sum(f"_b_{v}").over(ahead) - F.col(f"_b_{v}")).alias(f"_bb_{v}") for v in val_names],
        *[F.sum(f"_b_{v}").over(whole).alias(f"total_{v}") for v in val_names],
    )

    out = inner.join(per_bucket, on=["_bucket", *scope], how="inner")
    out = out.select(
        *[c for c in df.columns],
        *[(F.col(f"_bb_{v}") + F.col(f"_in_{v}")).alias(f"before_{v}") for v in val_names],
        *[F.col(f"total_{v}") for v in val_names],
    )
    return out
