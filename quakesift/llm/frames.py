"""Skew-resistant DataFrame helpers shared by several operators. None sends all rows of a hot key to one task."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakesift.functions.draws import uniform
from quakesift.runtime import materialize

# Split work into this many chunks per shuffle partition so that hash partitioning balances the load.
_SHARES_PER_PARTITION = 4
_MIN_ROWS_PER_SALT = 64


def skew_threshold(df: DataFrame, total: int) -> int:
    """Return how many of ``total`` rows or bytes can be grouped together without causing task skew."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, total // (_SHARES_PER_PARTITION * n_partitions))


def sum_column(df: DataFrame, column: str) -> int:
    """Return the sum of an integer column, or zero for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def assign_salt(salt: Sequence[str], n_salts: Column) -> Column:
    """Hash the ``salt`` columns to a salt value in ``[0, n_salts)``."""
    return F.pmod(F.xxhash64(*salt), n_salts)


def all_salts(n_salts: Column) -> Column:
    """Return an array of all salt values that ``assign_salt`` can produce."""
    return F.sequence(F.lit(0).cast("long"), n_salts - 1)


def max_rows_per_salt(df: DataFrame, total_rows: int) -> int:
    """Return the maximum number of rows, out of ``total_rows``, that a key can have before it needs salting."""
    return max(_MIN_ROWS_PER_SALT, skew_threshold(df, total_rows))


def salt_count_per_key(key_counts: DataFrame, key: str, max_rows: int) -> Column:
    """Return the number of salts each key needs, as a power of two, based on its ``n_rows`` in ``key_counts``.

    When ``max_rows`` comes from ``max_rows_per_salt``, only a few keys per shuffle partition can need more than one.
    """
    hot_hashes = defaultdict(list)
    for key_hash, n_rows in (
        key_counts.where(F.col("n_rows") > max_rows)
        .select(F.xxhash64(key), "n_rows")
        .collect()
    ):
        hot_hashes[2 ** (n_rows // max_rows).bit_length()].append(f"{key_hash}L")
    cases = [
        f"WHEN xxhash64({key}) IN ({', '.join(hashes)}) THEN {n_salts}"
        for n_salts, hashes in hot_hashes.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")


def with_group_totals(
    df: DataFrame,
    key: str,
    *agg_exprs: Column,
    salt: Sequence[str],
    least_rows: int = 1,
    how: str = "inner",
) -> DataFrame:
    """Add ``n_rows`` and other per-key aggregates to each row, like a window aggregation.

    Aggregates are partially computed before the shuffle, then joined back with hot keys salted on the ``salt``
    columns. Keys with fewer than ``least_rows`` rows have no match in the join. ``df`` is read twice.
    """
    groups = df.groupBy(key).agg(F.count("*").alias("n_rows"), *agg_exprs)
    groups = materialize(groups.where(F.col("n_rows") >= least_rows))
    n_salts = salt_count_per_key(
        groups, key, max_rows_per_salt(df, sum_column(groups, "n_rows"))
    )
    salted = df.withColumn("_lane", assign_salt(salt, n_salts))
    return salted.join(
        groups.withColumn("_lane", F.explode(all_salts(n_salts))), [key, "_lane"], how
    ).drop("_lane")


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent half-open intervals ``[start, end)`` per key. ``keys`` must identify one text."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    )
    numbered = flagged.withColumn("run", F.sum("opens").over(window))
    return (
        numbered.groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of a narrow DataFrame by hashing ``doc_id``, and add a broadcast hint."""
    sample_key = uniform(["doc_id"], seed, "fit sample")
    # Prefilter to about twice the sample size so that the sort cost does not depend on the table size.
    candidates = df.where(sample_key < (2 * max_rows + 100) / max(1, df.count()))
    return F.broadcast(candidates.orderBy(sample_key, *df.columns).limit(max_rows))
