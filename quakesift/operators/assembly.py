"""Pipeline stages that assemble numeric columns and indicators into a feature array."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakesift.functions.sql_text import MAX_INLINE_TERMS, NON_CODEGEN_EMPTY_ARRAY
from quakesift.operators.columns import nan_as_null, require_columns
from quakesift.operators.indicators import INDICATORS_COLUMN
from quakesift.operators.stages import FittedStage

FEATURES_COLUMN = "features"


@dataclass(eq=False)
class FeatureAssembler(FittedStage):
    """Adds a ``features`` array of the unscaled ``columns`` (missing values become 0), followed by any indicators."""

    columns: list[str]
    indicator_names: list[str]

    @property
    def names(self) -> list[str]:
        return [*self.columns, *self.indicator_names]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns)
        numeric_exprs = [
            f"coalesce(double({nan_as_null(dataset, name)}), 0D)"
            for name in self.columns
        ]
        if len(self.indicator_names) > MAX_INLINE_TERMS:
            features_sql = f"array({', '.join(numeric_exprs)}) || CAST({INDICATORS_COLUMN} AS array<double>)"
        else:
            indicator_exprs = [
                f"double({INDICATORS_COLUMN}[{position}])"
                for position in range(len(self.indicator_names))
            ]
            features_sql = f"array({', '.join(numeric_exprs + indicator_exprs)}) || {NON_CODEGEN_EMPTY_ARRAY}"
        return dataset.withColumn(FEATURES_COLUMN, F.expr(features_sql))


@dataclass(eq=False)
class FeatureSubset(FittedStage):
    """Selects the elements of ``features`` at ``positions``; ``names`` holds the corresponding feature names."""

    positions: list[int]
    names: list[str]

    @classmethod
    def keeping(
        cls, all_names: Sequence[str], selected_names: Sequence[str]
    ) -> "FeatureSubset":
        """Create a subset of the features in ``selected_names``, preserving their original order."""
        positions = [
            position
            for position, name in enumerate(all_names)
            if name in selected_names
        ]
        return cls(positions, [all_names[position] for position in positions])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            FEATURES_COLUMN,
            F.expr(
                f"array({', '.join(f'{FEATURES_COLUMN}[{p}]' for p in self.positions)})"
            ),
        )
