"""One-hot encoding with levels that are fixed by the training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakesift.functions.sql_text import (
    MAX_INLINE_TERMS,
    array_literal,
    count_true,
    literal,
    quoted,
)
from quakesift.operators.columns import require_columns
from quakesift.operators.frequencies import value_counts
from quakesift.operators.stages import FittedStage, Learner
from quakesift.runtime import collect_bounded
from quakesift.settings import MAX_LEVELS

INDICATORS_COLUMN = "indicators"


def _position(column: str, levels: Sequence[str]) -> str:
    """Return SQL for the 1-based position of a row's value in ``levels``: 0 if not found, null if the value is null."""
    return f"int(array_position(CAST({array_literal(levels)} AS array<string>), string({quoted(column)})))"


def _one_hot_sql(lengths: Mapping[str, int]) -> str:
    """Return SQL that concatenates one-hot arrays of the given lengths, each set at the position held in its column."""
    if sum(lengths.values()) <= MAX_INLINE_TERMS:
        indicator_exprs = [
            f"int({column} = {index + 1})"
            for column, length in lengths.items()
            for index in range(length)
        ]
        return f"CAST(array({', '.join(indicator_exprs)}) AS array<int>)"
    array_exprs = [
        f"slice(array_repeat(0, {length}) || array(1) || array_repeat(0, {length}), {length + 2} - {column}, {length})"
        for column, length in lengths.items()
    ]
    return " || ".join(array_exprs)


@dataclass(eq=False)
class IndicatorModel(FittedStage):
    """Adds ``indicators``, a 0/1 array in the order of ``names``. A null or unseen value is encoded as all zeros.

    The output is an array because levels are arbitrary strings, and those differing only in case would collide as
    column names.
    """

    levels: dict[str, list[str]]
    drop_first: bool = True

    @property
    def _indicated(self) -> dict[str, list[str]]:
        return {
            column: levels[int(self.drop_first) :]
            for column, levels in self.levels.items()
        }

    @property
    def names(self) -> list[str]:
        return [
            f"{column}_{level}"
            for column, levels in self._indicated.items()
            for level in levels
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.levels)
        positions, lengths = {}, {}
        for index, (column, levels) in enumerate(self._indicated.items()):
            positions[f"_level_{index}"] = F.expr(
                f"coalesce({_position(column, levels)}, 0)"
            )
            lengths[f"_level_{index}"] = len(levels)
        return (
            dataset.withColumns(positions)
            .withColumn(INDICATORS_COLUMN, F.expr(_one_hot_sql(lengths)))
            .drop(*positions)
        )

    def active_names(self) -> Column:
        """Return an array column with the names of the indicators that are 1 in each row."""
        name_exprs = [
            f"IF({_position(column, levels)} > 0, {literal(column + '_')} || string({quoted(column)}), NULL)"
            for column, levels in self._indicated.items()
        ]
        return F.expr(f"array_compact(array({', '.join(name_exprs)}))")

    def unseen_count(self) -> Column:
        """Return a column counting each row's non-null values that were not seen in training."""
        return F.expr(
            count_true(
                f"{_position(column, levels)} = 0"
                for column, levels in self.levels.items()
            )
        )

    def column_names(self, df: DataFrame) -> list[str]:
        """Return the indicator names used by ``as_columns``, appending underscores on case-insensitive collisions."""
        names = []
        used_names = {name.lower() for name in df.columns if name not in self.levels}
        # Hadoop would apply variable substitution to "${...}" when writing the schema.
        for name in (name.replace("${", "$_{") for name in self.names):
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            names.append(name)
        return names

    def as_columns(self, df: DataFrame) -> DataFrame:
        """Return the non-encoded columns followed by one column per indicator."""
        passthrough_columns = [name for name in df.columns if name not in self.levels]
        select_exprs = [
            *map(quoted, passthrough_columns),
            *(f"{INDICATORS_COLUMN}[{index}]" for index in range(len(self.names))),
        ]
        return (
            self.transform(df)
            .selectExpr(*select_exprs)
            .toDF(*passthrough_columns, *self.column_names(df))
        )


@dataclass(eq=False)
class IndicatorEncoder(Learner):
    """Learns the distinct non-null values of ``columns`` (default: all string columns) in natural sort order.

    Strings are matched exactly. Fitting fails if the total number of levels exceeds ``most_levels`` (default: the
    session's ``MAX_LEVELS``); use ``ClassShareEncoder`` for such high-cardinality keys.
    """

    columns: Sequence[str] | None = None
    drop_first: bool = True
    most_levels: int | None = None

    def _fit(self, dataset: DataFrame) -> IndicatorModel:
        string_columns = [name for name, dtype in dataset.dtypes if dtype == "string"]
        levels = {
            column: []
            for column in (string_columns if self.columns is None else self.columns)
        }
        if levels:
            counts = value_counts(dataset, list(levels)).where("value IS NOT NULL")
            max_levels = self.most_levels or MAX_LEVELS.get(dataset.sparkSession)
            level_rows = collect_bounded(
                counts,
                max_levels,
                f"levels; most_levels or {MAX_LEVELS.name} sets that limit",
            )
            for row in sorted(level_rows, key=lambda row: row.sort_key):
                levels[row.column_name].append(row.value)
        return IndicatorModel(levels, self.drop_first)
