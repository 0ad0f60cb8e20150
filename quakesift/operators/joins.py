"""Key-based joins for labels, lookup tables of any size, and submission templates."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakesift.functions.sql_text import quoted
from quakesift.runtime import Sized, materialize
from quakesift.settings import ROWS_PER_TASK

# Maximum number of hot key hashes to broadcast, which caps that table at about a megabyte. Any other key
# holds under 1/50,000 of the rows and is joined without salting.
_MAX_SALTED_KEYS = 50_000
_MAX_SALTS = 10_000
# Maximum number of key ranges in a filter that is pushed down to a scan.
_MAX_KEY_RANGES = 64

EXPLODE_SALTS_SQL = "explode(sequence(0, _lanes - 1))"


def require_unique_key(frame: DataFrame, key: str, origin: str) -> None:
    """Raise a ``ValueError`` with examples if the key has null or duplicate values."""
    violations = (
        frame.groupBy(key)
        .count()
        .where(f"{quoted(key)} IS NULL OR count > 1")
        .limit(5)
        .collect()
    )
    if violations:
        examples = ", ".join(
            f"{'null' if value is None else value} ({count} rows)"
            for value, count in violations
        )
        raise ValueError(f"{origin} has a null or repeated {key}: {examples}")


def attach_labels(features: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Inner join features and labels on ``key``, dropping unmatched rows from either side."""
    return features.join(labels, key)


def fill_template(template: DataFrame, predictions: DataFrame, key: str) -> DataFrame:
    """Left join predictions onto the template by key, regardless of row order. Missing predictions are null."""
    return template.select(key).join(predictions, key, "left")


def filter_by_key_ranges(df: DataFrame, target_keys: Sized, key: str) -> DataFrame:
    """Filter a stored table to a few ranges of its integer key that cover all ``target_keys``.

    Applied before a join, this enables data skipping between the ranges when the table is sorted by the key. If the
    keys do not fit in one task there is little to skip, so the table is returned unfiltered.
    """
    if not target_keys.fits_one_task:
        return df
    keys = np.unique(target_keys.frame.select(key).dropna().toArrow()[key].to_numpy())
    gap_indices = np.sort(
        np.argsort(-np.diff(keys.astype(float)))[: _MAX_KEY_RANGES - 1]
    )
    predicates = [
        f"{quoted(key)} BETWEEN {chunk[0]} AND {chunk[-1]}"
        for chunk in np.split(keys, gap_indices + 1)
        if len(chunk)
    ]
    return df.where(" OR ".join(predicates) or "false")


def _left_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys``, preserving the left side's column order."""
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} = {alias}" for key, alias in aliases.items()
    )
    return df.join(
        lookup.withColumnsRenamed(aliases), F.expr(join_condition), "left"
    ).drop(*aliases.values())


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each key that exceeds ``ROWS_PER_TASK`` rows and the number of salts it needs (``_lanes``)."""
    num_salts_sql = f"int(least(ceil(count(*) / {ROWS_PER_TASK.get(df.sparkSession)}), {_MAX_SALTS})) AS _lanes"
    hot_keys = (
        df.groupBy(F.xxhash64(*map(quoted, keys)).alias("_digest"))
        .agg(F.expr(num_salts_sql))
        .where("_lanes > 1")
    )
    return hot_keys.orderBy(F.desc("_lanes")).limit(_MAX_SALTED_KEYS)


def with_salt(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_sql: str,
    salt_column: str,
) -> DataFrame:
    """Add a salt column computed by ``salt_sql``, in which ``_lanes`` is the key's salt count from ``find_hot_keys``."""
    hashed_df = df.withColumn("_digest", F.xxhash64(*map(quoted, keys)))
    joined_df = _left_join(hashed_df, F.broadcast(hot_keys), ["_digest"]).fillna(
        {"_lanes": 1}
    )
    return joined_df.withColumn(salt_column, F.expr(salt_sql)).drop("_digest", "_lanes")


def salt_join_inputs(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    id_column: str,
    hot_keys: DataFrame,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_column`` to both sides of a join to split the ``hot_keys`` of the skewed side.

    Rows of ``skewed_df`` are salted by a hash of ``id_column``, and rows of ``other_df`` are replicated for every salt.
    """
    salt_sql = f"int(pmod(xxhash64({quoted(id_column)}), _lanes))"
    return with_salt(skewed_df, [key], hot_keys, salt_sql, salt_column), with_salt(
        other_df, [key], hot_keys, EXPLODE_SALTS_SQL, salt_column
    )


def lookup_join(
    df: DataFrame,
    lookup: Sized,
    keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left join a lookup table with unique keys. Its columns are null for unmatched rows.

    The lookup is broadcast if its measured size is small enough. Otherwise both sides are shuffled, and keys that
    exceed ``ROWS_PER_TASK`` rows are salted, with their lookup row replicated for each salt. Hot keys are found by
    counting; in a chain of joins, pass a cheaper table with the same keys as ``key_source``.
    """
    if lookup.fits_broadcast:
        return _left_join(df, lookup.for_join(), keys)
    hot_keys = materialize(
        find_hot_keys(df if key_source is None else key_source, keys)
    )
    # Salting by partition ID spreads even identical rows. Null keys never match, so they can take any salt.
    has_null = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    salted_df = with_salt(
        df,
        keys,
        hot_keys,
        f"spark_partition_id() % IF({has_null}, {_MAX_SALTS}, _lanes)",
        "_lane",
    )
    # Equal keys have equal hashes only if their types are the same.
    cast_lookup = lookup.frame.withColumns(
        {key: F.col(quoted(key)).try_cast(df.schema[key].dataType) for key in keys}
    )
    replicated_lookup = with_salt(
        cast_lookup, keys, hot_keys, EXPLODE_SALTS_SQL, "_lane"
    )
    return _left_join(
        salted_df, replicated_lookup.hint("merge"), [*keys, "_lane"]
    ).drop("_lane")


def lookup_columns(
    df: DataFrame, lookups: Sized, output_columns: Mapping[str, str]
) -> DataFrame:
    """Look up several columns in one (column name, key, result) table and add each result under its mapped name."""
    name_field, key_field, result_field = lookups.frame.schema
    joined_df = df
    for column, output_column in output_columns.items():
        column_lookup = lookups.frame.where(F.col(name_field.name) == column).select(
            key_field.name, result_field.name
        )
        join_key = F.col(quoted(column)).try_cast(key_field.dataType).alias("_key")
        joined_df = lookup_join(
            joined_df.select("*", join_key),
            lookups.derive(column_lookup.toDF("_key", output_column)),
            ["_key"],
            df.select(join_key),
        ).drop("_key")
    return joined_df
