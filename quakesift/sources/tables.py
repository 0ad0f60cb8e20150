"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quakesift.functions.sql_text import quoted
from quakesift.operators.columns import require_columns
from quakesift.schema import TABLE_SCHEMAS
from quakesift.settings import BYTES_PER_BATCH
from quakesift.sources.csv_files import read_csv
from quakesift.sources.files import exists, is_file, join_path
from quakesift.sources.store import Store


def _conform_to_schema(
    df: DataFrame, schema: StructType, source_path: str
) -> DataFrame:
    require_columns(df, schema.names, source_path)
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if df.dtypes == expected_dtypes:
        return df
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in expected_dtypes
        )
    )


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are left unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, all_cores: bool = False
) -> DataFrame:
    """Read ``<name>.parquet``, ``<name>.csv`` or a table that another job stored as ``<name>``.

    Missing columns raise an error and undeclared columns are dropped. ``all_cores`` applies ``repartition_small_scan``.
    """
    schema = TABLE_SCHEMAS[name]
    base_path = join_path(data_dir, name)
    if exists(spark, f"{base_path}.parquet"):
        df = _conform_to_schema(
            spark.read.parquet(f"{base_path}.parquet"), schema, f"{base_path}.parquet"
        )
    elif exists(spark, f"{base_path}.csv"):
        df = read_csv(spark, f"{base_path}.csv", schema)
    elif Store(spark, data_dir).has(name):
        df = _conform_to_schema(Store(spark, data_dir).read(name), schema, base_path)
    else:
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor {name}.csv"
        )
    return repartition_small_scan(df, schema.names[0]) if all_cores else df


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a single file or a landing directory, as a stream of size-limited micro-batches."""
    schema = TABLE_SCHEMAS[name]
    path = join_path(data_dir, f"{name}.parquet")
    if spark.read.schema(schema).parquet(path).inputFiles():
        require_columns(spark.read.parquet(path), schema.names, path)
    if is_file(spark, path):
        # The file stream source accepts a directory or a glob pattern, but not a plain file path.
        path = join_path(data_dir, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BYTES_PER_BATCH.get(spark))
        .parquet(path)
    )
