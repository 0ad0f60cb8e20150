"""Base classes for using plain dataclasses as ``pyspark.ml`` pipeline stages, with support for saving and loading."""

import json
from dataclasses import fields
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from quakesift.sources.files import join_path, read_text, write_text

# ``PipelineModel.load`` reads a saved stage's class name from this path.
_METADATA_PATH = "metadata/part-00000"


class Learner(Estimator):
    """An estimator whose parameters are dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class FittedStage(Model, MLWritable, MLReadable):
    """A transformer that saves its fields as JSON. Stages with tables or forests override ``export`` and ``restore``."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    @property
    def needs_batch(self) -> bool:
        """Whether the stage counts, materializes or regroups its input and therefore does not support streaming."""
        return False

    def export(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Write any large state under ``path`` and return the remaining state for JSON serialization."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @classmethod
    def restore(
        cls, spark: SparkSession, path: str, state: dict[str, Any]
    ) -> "FittedStage":
        """Rebuild a stage from the output of ``export``."""
        return cls(**state)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        state = self.stage.export(self.sparkSession, path)
        stage_class = type(self.stage)
        metadata = {
            "class": f"{stage_class.__module__}.{stage_class.__name__}",
            "state": state,
        }
        write_text(
            self.sparkSession, join_path(path, _METADATA_PATH), json.dumps(metadata)
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[FittedStage]):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> FittedStage:
        state = json.loads(
            read_text(self.sparkSession, join_path(path, _METADATA_PATH))
        )["state"]
        return self.stage_class.restore(self.sparkSession, path, state)
