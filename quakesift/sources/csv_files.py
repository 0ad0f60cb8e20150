"""Read and write CSV files with a header row, where an empty field is null and ``""`` is an empty string."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quakesift.functions.sql_text import quoted
from quakesift.operators.columns import require_columns, select_columns
from quakesift.sources.files import exists, join_path, touch

# Set to true if quoted input fields contain line breaks. Such files are not splittable across tasks.
MULTILINE_KEY = "spark.quakesift.csvMultiLine"

# Marker file that ``write_csv`` adds to directories that must be read in multiline mode.
_MULTILINE_MARKER = "_MULTILINE"
_CORRUPT_RECORD_COLUMN = "_bad_line"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With the default ``nullValue``, Spark also reads a quoted empty string as null. Any other value distinguishes the
# two, so use a sentinel that should never appear in the data: a Unicode noncharacter.
_UNUSED_NULL_MARKER = chr(0xFFFF)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool | None = None,
    as_text: bool = False,
) -> DataFrame:
    """Read a CSV file or directory in a single parallel pass.

    Schema columns are matched by name, in any order. A missing column, a mismatched header, a wrong field count or a
    value of the wrong type raises an error. Without a schema, types are inferred in an extra pass, unless ``as_text``
    reads every column as a string. Line breaks inside fields require ``multi_line``, which by default is enabled only
    if ``MULTILINE_KEY`` is true or ``write_csv`` marked the directory as multiline.
    """
    if multi_line is None:
        multiline_enabled = spark.conf.get(MULTILINE_KEY, "false").lower() == "true"
        multi_line = multiline_enabled or exists(
            spark, join_path(path, _MULTILINE_MARKER)
        )
    # Disable column pruning, which would prevent the parser from detecting truncated lines.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        nullValue=_UNUSED_NULL_MARKER,
        multiLine=multi_line,
        columnPruning=False,
    )
    raw_df = reader.csv(path, inferSchema=schema is None and not as_text)
    schema = schema or raw_df.schema
    require_columns(raw_df, schema.names, path)
    fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in raw_df.columns
    ]
    read_schema = StructType(fields).add(_CORRUPT_RECORD_COLUMN, StringType())
    parsed_df = reader.csv(
        path,
        schema=read_schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    error_prefix = f"A line of {path} does not fit its columns. If fields hold line breaks, set {MULTILINE_KEY}."
    error_message = F.format_string(
        "%s First field: %s. Line: %s",
        F.lit(error_prefix),
        quoted(raw_df.columns[0]),
        _CORRUPT_RECORD_COLUMN,
    )
    return select_columns(
        parsed_df.where(
            F.assert_true(F.isnull(_CORRUPT_RECORD_COLUMN), error_message).isNull()
        ),
        schema.names,
    )


def write_csv(frame: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV files to a new directory. Use ``single_file`` for results that must be submitted as one file."""
    string_columns = [quoted(name) for name, dtype in frame.dtypes if dtype == "string"]
    observation = Observation()
    multiline_row_count = F.count_if(
        F.concat_ws("", *string_columns).rlike("[\r\n]")
    ).alias("broken_rows")
    observed_df = (frame.repartition(1) if single_file else frame).observe(
        observation, multiline_row_count
    )
    observed_df.write.options(**_CSV_OPTIONS).csv(path)
    if observation.get["broken_rows"]:
        touch(frame.sparkSession, join_path(path, _MULTILINE_MARKER))
