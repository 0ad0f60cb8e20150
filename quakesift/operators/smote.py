"""Class balancing with SMOTE oversampling (Chawla et al., JAIR 16, 2002)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakesift.functions.draws import uniform
from quakesift.functions.scalars import recode
from quakesift.functions.sql_text import (
    MAX_INLINE_TERMS,
    NON_CODEGEN_EMPTY_ARRAY,
    is_in,
    quoted,
)
from quakesift.operators.assembly import FEATURES_COLUMN
from quakesift.operators.frequencies import class_sizes
from quakesift.operators.joins import lookup_join
from quakesift.operators.neighbours import NeighbourSearch
from quakesift.operators.splits import with_random_rank
from quakesift.runtime import materialize, measure_size, run_concurrently

COPY_NO = "copy_no"
EXACT_SEARCH = NeighbourSearch()

# A source row that needs more synthetic samples than this generates them in chunks of this size, spread across tasks.
_COPIES_PER_RUN = 10_000


def minority_class_sizes(sizes: Mapping) -> dict:
    """Return the sizes of the classes that are smaller than the largest class."""
    majority_size = max(sizes.values(), default=0)
    return {value: size for value, size in sizes.items() if size < majority_size}


def _allocate_sample_quotas(
    sources_df: DataFrame,
    key: str,
    label: str,
    sizes: Mapping,
    target_size: int,
    seed: int,
) -> DataFrame:
    """Split each class's synthetic sample count evenly across its source rows, assigning the remainder at random."""
    base_quota = recode(
        label, {value: (target_size - size) // size for value, size in sizes.items()}
    )
    remainder = recode(
        label, {value: (target_size - size) % size for value, size in sizes.items()}
    )
    quota = base_quota + (F.col("_rank") < remainder).cast("bigint")
    ranked_df = with_random_rank(
        sources_df.select(key, label), [key], label, sizes, seed, "_rank"
    )
    return ranked_df.select(key, label, quota.alias("_copies")).where("_copies > 0")


def _draw_synthetic_samples(
    sources_df: DataFrame, key: str, label: str, seed: int, has_long_runs: bool
) -> DataFrame:
    """Return one row per synthetic sample, with a randomly drawn neighbour and interpolation factor (``gap``)."""
    chunks_df = sources_df.selectExpr(
        "*", f"explode(sequence(1L, _copies, {_COPIES_PER_RUN}L)) AS _first"
    )
    if has_long_runs:
        chunks_df = chunks_df.repartition(
            4 * sources_df.sparkSession.sparkContext.defaultParallelism, key, "_first"
        )
    copy_numbers = (
        f"sequence(int(_first), int(least(_first + {_COPIES_PER_RUN - 1}, _copies)))"
    )
    neighbour_index = (
        uniform([key, COPY_NO], seed, "neighbour") * F.size("_neighbours")
    ).cast("int")
    return chunks_df.selectExpr("*", f"explode({copy_numbers}) AS {COPY_NO}").select(
        key,
        COPY_NO,
        label,
        F.get("_neighbours", neighbour_index).alias("neighbour_id"),
        uniform([key, COPY_NO], seed, "gap").alias("gap"),
    )


def _interpolation_sql(width: int) -> str:
    """Return SQL interpolating from source to neighbour by ``gap``. Inlined elements support codegen; lambdas do not."""
    if width > MAX_INLINE_TERMS:
        return "zip_with(_source, _neighbour, (source, neighbour) -> source + gap * (neighbour - source))"
    elements = (
        f"_source[{i}] + gap * (_neighbour[{i}] - _source[{i}])" for i in range(width)
    )
    return f"array({', '.join(elements)}) || {NON_CODEGEN_EMPTY_ARRAY}"


def smote(
    frame: DataFrame,
    key: str,
    label: str,
    search: NeighbourSearch = EXACT_SEARCH,
    seed: int = 0,
    whole_numbers: Sequence[int] = (),
) -> DataFrame:
    """Oversample every class to the size of the largest by interpolating between rows and their nearest neighbours.

    Returns the key, ``copy_no``, the label, ``neighbour_id``, ``gap`` and ``features``. Original rows have ``copy_no``
    0. A synthetic row has its source row's key and the features ``source + gap * (neighbour - source)``, truncated
    toward zero at the indices in ``whole_numbers``. Random draws depend only on the seed, the key and the copy
    number, so reruns and task retries produce the same rows.

    Only the minority classes are materialized. The original rows are read from ``frame`` again, so it must be
    deterministic.
    """
    samples_df = frame.select(key, label, FEATURES_COLUMN)
    originals_df = samples_df.selectExpr(
        quoted(key),
        f"0 AS {COPY_NO}",
        quoted(label),
        "bigint(NULL) AS neighbour_id",
        "double(NULL) AS gap",
        FEATURES_COLUMN,
    )
    all_sizes = class_sizes(samples_df, label)
    minority_sizes = minority_class_sizes(all_sizes)
    if not minority_sizes:
        return originals_df
    target_size = max(all_sizes.values())
    min_size = min(minority_sizes.values())
    if min_size <= search.k:
        raise ValueError(
            f"Balancing needs more than {search.k} rows per class, but {label} has the sizes {all_sizes}"
        )

    minority_df = materialize(samples_df.where(F.col(label).isin(list(minority_sizes))))
    neighbours_df, quotas_df, vectors = run_concurrently(
        frame.sparkSession,
        [
            lambda: search.run(minority_df, key, label, minority_sizes),
            lambda: materialize(
                _allocate_sample_quotas(
                    minority_df, key, label, minority_sizes, target_size, seed
                )
            ),
            lambda: measure_size(minority_df.select(key, FEATURES_COLUMN)),
        ],
    )
    sorted_neighbours_sql = "sort_array(collect_list(struct(neighbour_rank, neighbour_id))).neighbour_id AS _neighbours"
    sources_df = (
        neighbours_df.groupBy(key)
        .agg(F.expr(sorted_neighbours_sql))
        .join(quotas_df, key)
    )
    draws_df = materialize(
        _draw_synthetic_samples(
            sources_df,
            key,
            label,
            seed,
            has_long_runs=target_size // min_size > _COPIES_PER_RUN,
        )
    )

    pairs_df = lookup_join(
        draws_df, vectors.derive(vectors.frame.toDF(key, "_source")), [key]
    )
    pairs_df = lookup_join(
        pairs_df,
        vectors.derive(vectors.frame.toDF("neighbour_id", "_neighbour")),
        ["neighbour_id"],
        draws_df,
    )
    features_sql = _interpolation_sql(
        minority_df.select(F.size(FEATURES_COLUMN)).first()[0]
    )
    if whole_numbers:
        is_integer_feature = is_in("position", whole_numbers)
        features_sql = f"transform({features_sql}, (value, position) -> IF({is_integer_feature}, value - value % 1, value))"
    return originals_df.union(pairs_df.select(*draws_df.columns, F.expr(features_sql)))
