"""Deterministic holdout splits and cross-validation folds based only on row keys and a seed."""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakesift.functions.draws import RANDOM_KEY_BITS, random_sort_key, uniform
from quakesift.functions.scalars import recode
from quakesift.operators.frequencies import class_sizes
from quakesift.operators.joins import lookup_join
from quakesift.operators.ordering import running_totals
from quakesift.runtime import materialize_aggregate
from quakesift.settings import ROWS_PER_TASK

# Each counting pass of the exact split resolves this many more leading bits of the cutoff sort key.
_BITS_PER_PASS = 12


def stable_holdout(keys: Sequence[str], fraction: float, seed: int) -> Column:
    """Return a predicate matching about ``fraction`` of all keys. A key's assignment is independent of other rows."""
    return uniform(keys, seed, "holdout") < fraction


def exact_holdout(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> Column:
    """Return a predicate matching exactly ``ceil(fraction * n)`` rows of ``df``. Keys must be unique."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The holdout fraction must lie between 0 and 1, not at {fraction}"
        )
    return _smallest_keys_predicate(
        df,
        keys,
        random_sort_key(keys, seed, "holdout"),
        lambda n: math.ceil(Fraction(str(fraction)) * n),
    )


def exact_sample(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> Column:
    """Return a predicate matching ``sample_size`` rows of ``df``, or all rows if it has fewer. Keys must be unique."""
    return _smallest_keys_predicate(
        df, keys, random_sort_key(keys, seed, "sample"), lambda n: min(sample_size, n)
    )


def _smallest_keys_predicate(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    get_sample_size: Callable[[int], int],
) -> Column:
    """Return a predicate matching the rows with the smallest sort keys. ``get_sample_size`` takes the total row count.

    Uses radix selection to avoid a global sort: counting sort keys by their leading bits finds the bucket containing
    the cutoff, and only that bucket is searched further. The result is a simple comparison with a literal.
    """
    candidates_df, cutoff_rank = df.select(sort_key.alias("_ticket"), *keys), None
    for shift in range(RANDOM_KEY_BITS - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        leading_bits = F.shiftright("_ticket", shift)
        bucket_counts = sorted(candidates_df.groupBy(leading_bits).count().collect())
        if cutoff_rank is None:
            cutoff_rank = get_sample_size(sum(size for _, size in bucket_counts))
            if cutoff_rank == 0:
                return F.lit(False)
        for bucket, size in bucket_counts:
            if cutoff_rank <= size:
                break
            cutoff_rank -= size
        candidates_df = candidates_df.where(leading_bits == bucket)
        if size <= ROWS_PER_TASK.get(df.sparkSession):
            break
    cutoff_row = (
        candidates_df.orderBy(*candidates_df.columns).offset(cutoff_rank - 1).first()
    )
    cutoff = [
        F.lit(value).cast(field.dataType).alias(field.name)
        for value, field in zip(cutoff_row, candidates_df.schema)
    ]
    return F.struct(sort_key.alias("_ticket"), *keys) <= F.struct(*cutoff)


def with_random_rank(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    sizes: Mapping,
    seed: int,
    output_column: str,
) -> DataFrame:
    """Add a zero-based random rank within each class. ``sizes`` is the result of ``class_sizes``.

    Sort keys are uniformly distributed, so their leading bits split even a dominant class into evenly sized buckets.
    Each bucket is ranked independently and offset by the row count of the preceding buckets.
    """
    spark = df.sparkSession
    min_buckets = max(
        max(sizes.values(), default=0) // ROWS_PER_TASK.get(spark),
        spark.sparkContext.defaultParallelism,
    )
    bucketed_df = df.withColumn(
        "_ticket", random_sort_key(keys, seed, "rank")
    ).withColumn(
        "_bucket", F.shiftright("_ticket", RANDOM_KEY_BITS - min_buckets.bit_length())
    )
    counts = materialize_aggregate(bucketed_df.groupBy(label, "_bucket").count())
    offsets_df = running_totals(counts, [label], ["_bucket"], {"rows": "count"}).select(
        label, "_bucket", F.expr("rows_upto - count AS _start")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(label, "_bucket").orderBy("_ticket", *keys)
    )
    joined_df = lookup_join(bucketed_df, counts.derive(offsets_df), [label, "_bucket"])
    return joined_df.withColumn(
        output_column, F.col("_start") + rank_in_bucket - 1
    ).drop("_ticket", "_bucket", "_start")


def with_folds(
    df: DataFrame, keys: Sequence[str], label: str, folds: int, seed: int
) -> DataFrame:
    """Add a zero-based, stratified ``fold`` column, assigned round-robin over each class's rows in random order.

    Fold sizes differ by at most one, both per class and overall. Rows with a missing label are dropped.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    sizes = class_sizes(df, label)
    class_offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    ranked_df = with_random_rank(
        df.dropna(subset=[label]), keys, label, sizes, seed, "_rank"
    )
    return ranked_df.withColumn(
        "fold", ((recode(label, class_offsets) + F.col("_rank")) % folds).cast("int")
    ).drop("_rank")
