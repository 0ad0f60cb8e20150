"""Helpers for checkpointing intermediate results, measuring their size, and running Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from quakesift.functions.sql_text import quoted
from quakesift.settings import BROADCAST_BYTES, ROWS_PER_TASK

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quakesift-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, so that downstream reads of a wide table benefit from column pruning."""
    path = new_temp_path(df.sparkSession, "stash")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Sized:
    """A DataFrame with measured upper bounds on its row count and byte size, used to choose an execution strategy."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_BYTES.get(self.frame.sparkSession)

    @property
    def fits_one_task(self) -> bool:
        return self.fits_broadcast and self.rows <= ROWS_PER_TASK.get(
            self.frame.sparkSession
        )

    def derive(self, df: DataFrame) -> "Sized":
        """Wrap a filter, projection or aggregate of this DataFrame, reusing the same size bounds."""
        return replace(self, frame=df)

    def where(self, condition: str) -> "Sized":
        return self.derive(self.frame.where(condition))

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.frame) if self.fits_broadcast else self.frame


def _variable_width_bytes_expr(field: StructField) -> str | None:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"octet_length({name})"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8L * array_size({name})"
    return (
        None
        if isinstance(data_type, AtomicType)
        else f"8L * octet_length(string({name}))"
    )


def measure_size(df: DataFrame) -> Sized:
    """Measure the row count and byte size of a DataFrame that is cheap to rescan, such as a materialized one."""
    variable_width_exprs = [
        f"coalesce({size_expr}, 0)"
        for size_expr in map(_variable_width_bytes_expr, df.schema)
        if size_expr
    ]
    row_bytes_expr = " + ".join([f"{8 * (len(df.schema) + 1)}L", *variable_width_exprs])
    row_count, size_bytes = df.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes_expr}), 0)"
    ).collect()[0]
    return Sized(df, row_count, size_bytes)


def materialize_aggregate(df: DataFrame) -> Sized:
    """Materialize and measure an aggregate. A small result is coalesced to one partition to avoid later shuffles."""
    sized = measure_size(materialize(df))
    return sized.derive(sized.frame.coalesce(1)) if sized.fits_one_task else sized


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list:
    """Collect a small DataFrame, such as a list of classes, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of a few fitted values, such as limits or names. Arrow avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def iter_concurrent_results(
    spark: SparkSession, actions: Sequence[Callable[[], Any]], max_workers: int
) -> Iterator:
    """Run independent Spark actions concurrently and yield their results in order. A failure cancels pending ones."""
    pool = ThreadPoolExecutor(max_workers=max(1, max_workers))
    try:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Any]],
    max_workers: int | None = None,
) -> list:
    """Run independent Spark actions concurrently and return their results. Defaults to one thread per action."""
    return list(iter_concurrent_results(spark, actions, max_workers or len(actions)))
