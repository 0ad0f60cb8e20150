"""Class-probability (target) encoding: replace a high-cardinality key with the class proportions of its rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakesift.functions.sql_text import (
    MAX_INLINE_TERMS,
    array_literal,
    count_true,
    is_in,
    literal,
    quoted,
)
from quakesift.operators.columns import require_columns
from quakesift.operators.frequencies import class_sizes
from quakesift.operators.joins import lookup_columns
from quakesift.operators.ordering import with_group_total
from quakesift.operators.stages import FittedStage, Learner
from quakesift.runtime import Sized, materialize, measure_size, materialize_aggregate


def _unpivot_keys(
    df: DataFrame, keys: Sequence[str], label: str, weight: str = "1"
) -> DataFrame:
    """Unpivot labelled rows to one row per key column. Keys are cast to string if their types differ."""
    require_columns(df, [*keys, label])
    same_type = len({df.schema[key].dataType for key in keys}) == 1
    key_exprs = [
        quoted(key) if same_type else f"string({quoted(key)}) AS {quoted(key)}"
        for key in keys
    ]
    return (
        df.selectExpr(
            *key_exprs, f"{quoted(label)} AS _label", f"bigint({weight}) AS _weight"
        )
        .where("_label IS NOT NULL")
        .unpivot(["_label", "_weight"], None, "key_column", "key")
        .selectExpr("key_column", "key", "_label AS label", "_weight AS rows")
    )


def class_counts(
    df: DataFrame, keys: Sequence[str], label: str, weight: str = "1"
) -> DataFrame:
    """Sum ``weight`` into ``rows`` per ``key_column``, ``key`` (including null) and non-null ``label`` in one pass."""
    return (
        _unpivot_keys(df, keys, label, weight)
        .groupBy("key_column", "key", "label")
        .agg(F.expr("sum(rows) AS rows"))
    )


def class_probabilities(counts: DataFrame) -> DataFrame:
    """Add ``key_share`` (marginal), ``joint_share`` and ``probability`` (conditional) to ``class_counts`` output.

    Rows with a null key count towards the total but are excluded from the result.
    """
    totals_df = with_group_total(
        materialize_aggregate(counts), ["key_column"], "rows", "_total"
    ).frame.where("key IS NOT NULL")
    return totals_df.withColumn(
        "_key_rows", F.sum("rows").over(Window.partitionBy("key_column", "key"))
    ).selectExpr(
        *counts.columns,
        "_key_rows / _total AS key_share",
        "rows / _total AS joint_share",
        "rows / _key_rows AS probability",
    )


def build_share_lookup(counts: DataFrame, classes: Sequence) -> DataFrame:
    """Aggregate ``class_counts`` to one row per non-null key, with ``rows`` and ``shares`` in ``classes`` order."""
    valid_df = counts.where("key IS NOT NULL").where(is_in("label", classes))
    if len(classes) <= MAX_INLINE_TERMS:
        per_class_sql = f"array({', '.join(f'sum(IF(label = {literal(value)}, rows, 0))' for value in classes)})"
        shares_sql = f"array({', '.join(f'per_class[{index}] / rows' for index in range(len(classes)))})"
    else:
        class_index_sql = (
            f"int(array_position({array_literal(classes)}, label)) AS class_no"
        )
        valid_df = valid_df.groupBy("key_column", "key", "label").agg(
            F.expr("sum(rows) AS rows"), F.expr(class_index_sql)
        )
        per_class_sql = "map_from_entries(collect_list(struct(class_no, rows)))"
        shares_sql = f"transform(sequence(1, {len(classes)}), no -> coalesce(try_element_at(per_class, no), 0) / rows)"
    return (
        valid_df.groupBy("key_column", "key")
        .agg(F.expr("sum(rows) AS rows"), F.expr(f"{per_class_sql} AS per_class"))
        .selectExpr(
            "key_column",
            "key",
            "rows",
            f"CAST({shares_sql} AS array<double>) AS shares",
        )
    )


@dataclass(eq=False)
class ClassShareModel(FittedStage):
    """Adds a ``<key>_<name>`` column with the unsmoothed class share for each key and class.

    A class never observed with the key is encoded as 0, or as null if ``fill_zeros`` is false. The same applies to
    every class of a null or unseen key. If set, ``unseen_column`` holds the number of null or unseen keys in the row.
    """

    keys: list[str]
    names: list[str]
    lookup: Sized
    drop_keys: bool = True
    fill_zeros: bool = True
    unseen_column: str | None = None

    @property
    def output_columns(self) -> list[str]:
        return [f"{key}_{name}" for key in self.keys for name in self.names]

    @property
    def needs_batch(self) -> bool:
        return not self.lookup.fits_broadcast

    def with_share_arrays(
        self, df: DataFrame, array_columns: Sequence[str]
    ) -> DataFrame:
        """Add each key's shares as an array in class order. The array is null for a null or unseen key."""
        require_columns(df, self.keys)
        return lookup_columns(
            df,
            self.lookup.derive(self.lookup.frame.drop("rows")),
            dict(zip(self.keys, array_columns)),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_columns = [
            quoted(name)
            for name in dataset.columns
            if not (self.drop_keys and name in self.keys)
        ]
        array_columns = [f"_shares_{index}" for index in range(len(self.keys))]
        null_function = "coalesce" if self.fill_zeros else "nullif"
        share_exprs = [
            f"{null_function}({array}[{index}], 0D)"
            for array in array_columns
            for index in range(len(self.names))
        ]
        output_exprs = [
            f"{expr} AS {quoted(name)}"
            for expr, name in zip(share_exprs, self.output_columns)
        ]
        if self.unseen_column:
            output_exprs.append(
                f"{count_true(f'{array} IS NULL' for array in array_columns)} AS {quoted(self.unseen_column)}"
            )
        return self.with_share_arrays(dataset, array_columns).selectExpr(
            *passthrough_columns, *output_exprs
        )

    def export(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        self.lookup.frame.write.parquet(f"{folder}/lookup")
        return super().export(spark, folder) | {"lookup": "lookup"}

    @classmethod
    def restore(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> "ClassShareModel":
        return cls(
            **state
            | {
                "lookup": measure_size(
                    spark.read.parquet(f"{folder}/{state['lookup']}")
                )
            }
        )


@dataclass(eq=False)
class ClassShareEncoder(Learner):
    """Learns the class shares of each key column independently, from rows with a non-null key and label.

    ``classes`` maps class values to their names, in output order. By default they are inferred from the data and sorted.
    """

    keys: Sequence[str]
    label: str
    classes: Mapping[Any, str] | None = None
    drop_keys: bool = True
    fill_zeros: bool = True
    unseen_column: str | None = None

    def _fit(self, dataset: DataFrame) -> ClassShareModel:
        if self.classes is None:
            counts = materialize(
                class_counts(dataset, self.keys, self.label).where("key IS NOT NULL")
            )
            classes = {value: str(value) for value in class_sizes(counts, "label")}
        else:
            counts, classes = (
                _unpivot_keys(dataset, self.keys, self.label),
                self.classes,
            )
        lookup = materialize_aggregate(build_share_lookup(counts, list(classes)))
        names = list(classes.values())
        return ClassShareModel(
            list(self.keys),
            names,
            lookup,
            self.drop_keys,
            self.fill_zeros,
            self.unseen_column,
        )
