"""Versioned storage for a job's tables and models, with replaces and appends that never expose partial writes."""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from quakesift.runtime import new_temp_path, run_concurrently
from quakesift.sources.csv_files import write_csv
from quakesift.sources.files import exists, join_path, list_names, move, touch

log = logging.getLogger(__name__)

HISTORY_DIR = "_history"

_COMPLETE = "_COMPLETE"
_VERSION_DIR_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")
# Versions are grouped into bucket directories so that a lookup does not have to list them all.
_BUCKET_DIR_PATTERN = re.compile(r"from\d{9}")
_VERSIONS_PER_BUCKET = 500


def _version_bucket_name(version: int) -> str:
    return f"from{version - version % _VERSIONS_PER_BUCKET:09d}"


@dataclass(frozen=True)
class Store:
    """A job's output directory. Only one run may write to it at a time.

    Every write goes to a new directory and is committed by a marker file. A *replaced* table is then moved to
    ``<name>``, where any reader can find it, and the previous version is kept in ``_history``. An *appended* table has
    one numbered version per batch under ``<name>``. Nothing is overwritten or deleted, so an interrupted run always
    leaves a usable state.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "Store":
        """Create a store at ``output_dir``, or at a new path in shared storage if none is given."""
        store = cls(
            spark, str(output_dir) if output_dir else new_temp_path(spark, job_name)
        )
        log.info("%s writes to %s", job_name, store.folder)
        return store

    def _is_complete(self, path: str) -> bool:
        return exists(self.spark, join_path(path, _COMPLETE))

    def versions(
        self, name: str, only_version: int | None = None
    ) -> Iterator[tuple[int, str]]:
        """Yield the number and path of each committed version, newest first. Directories are checked lazily."""
        table_dir = join_path(self.folder, name)
        buckets = (
            filter(_BUCKET_DIR_PATTERN.fullmatch, list_names(self.spark, table_dir))
            if only_version is None
            else [_version_bucket_name(only_version)]
        )
        for bucket in sorted(buckets, reverse=True):
            matches = filter(
                None,
                map(
                    _VERSION_DIR_PATTERN.fullmatch,
                    list_names(self.spark, join_path(table_dir, bucket)),
                ),
            )
            for version, path in sorted(
                ((int(m[1]), join_path(table_dir, bucket, m[0])) for m in matches),
                reverse=True,
            ):
                if only_version in (None, version) and self._is_complete(path):
                    yield version, path

    def last_version(self, name: str) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next((version for version, _ in self.versions(name)), 0)

    def find(self, name: str, version: int | None = None) -> str | None:
        """Return the path of a version (default: the current one), or None if it does not exist."""
        if version is not None:
            return next((path for _, path in self.versions(name, version)), None)
        if self._is_complete(join_path(self.folder, name)):
            return join_path(self.folder, name)
        # An interrupted replace can leave the new, committed version in the history directory.
        return next(
            (
                path
                for table in (name, join_path(HISTORY_DIR, name))
                for _, path in self.versions(table)
            ),
            None,
        )

    def has(self, name: str) -> bool:
        return self.find(name) is not None

    def path(self, name: str, version: int | None = None) -> str:
        """Like ``find``, but raise ``FileNotFoundError`` if the table is missing."""
        table_path = self.find(name, version)
        if table_path is None:
            raise FileNotFoundError(f"{self.folder} holds no complete '{name}'")
        return table_path

    def _add_version(
        self, name: str, write_fn: Callable[[str], None], version: int
    ) -> str:
        path = join_path(
            self.folder,
            name,
            _version_bucket_name(version),
            f"v{version:06d}-{uuid.uuid4().hex[:8]}",
        )
        write_fn(path)
        touch(self.spark, join_path(path, _COMPLETE))
        return path

    def _replace(self, name: str, write_fn: Callable[[str], None]) -> str:
        current_path = join_path(self.folder, name)
        history_name = join_path(HISTORY_DIR, name)
        already_exists = exists(self.spark, current_path)
        if already_exists and not self._is_complete(current_path):
            raise FileExistsError(
                f"{current_path} is not a table that an earlier run stored; choose another output folder"
            )
        staging_path = self._add_version(
            history_name, write_fn, self.last_version(history_name) + 1
        )
        if already_exists:
            move(
                self.spark,
                current_path,
                join_path(
                    self.folder, history_name, f"replaced-{uuid.uuid4().hex[:8]}"
                ),
            )
        move(self.spark, staging_path, current_path)
        return current_path

    def publish(
        self, name: str, write_fn: Callable[[str], None], version: int | None = None
    ) -> str:
        """Replace the table with the output of ``write_fn`` or, given a ``version``, add it unless it exists."""
        if version is None:
            return self._replace(name, write_fn)
        return self.find(name, version) or self._add_version(name, write_fn, version)

    def write(self, name: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Publish a Parquet table and return the stored rows."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet, version)
        )

    def write_all(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> dict[str, DataFrame]:
        """Publish several tables concurrently."""
        writes = [partial(self.write, name, df, version) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def write_apart(
        self, df: DataFrame, destination: Column, names: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Replace several tables in one pass over ``df``; ``destination`` routes each row to one of ``names``."""
        staging_dir = join_path(
            self.folder, HISTORY_DIR, f"parts-{uuid.uuid4().hex[:8]}"
        )
        df.withColumn("_table", destination).write.partitionBy("_table").parquet(
            staging_dir
        )

        def move_partition(name: str, path: str) -> None:
            if exists(
                self.spark, partition_path := join_path(staging_dir, f"_table={name}")
            ):
                move(self.spark, partition_path, path)
            else:
                df.limit(0).write.parquet(path)

        reader = self.spark.read.schema(df.schema)
        return {
            name: reader.parquet(self.publish(name, partial(move_partition, name)))
            for name in names
        }

    def write_csv(self, name: str, df: DataFrame, single_file: bool = False) -> str:
        """Replace a CSV table, written with a header row, and return its path."""
        return self.publish(name, partial(write_csv, df, single_file=single_file))

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read one version of a table (default: the current one)."""
        return self.spark.read.parquet(self.path(name, version))

    def read_appended(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read all versions of a table. With a schema, a missing table is read as empty instead of raising."""
        paths = [path for _, path in self.versions(name)]
        if schema is not None:
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.read.parquet(*(paths or [self.path(name)]))

    def save_model(self, name: str, model: PipelineModel) -> None:
        self.publish(name, model.write().session(self.spark).save)

    def load_model(self, name: str) -> PipelineModel:
        return PipelineModel.read().session(self.spark).load(self.path(name))
