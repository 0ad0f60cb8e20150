"""Jobs that apply the operators to an event log, where values are continuous and key and class cardinality is unbounded."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakesift.operators.class_shares import ClassShareEncoder
from quakesift.operators.outliers import approximate_fences, iqr_filter
from quakesift.sources.store import Store
from quakesift.sources.tables import read_table


def iqr_filter_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events whose value is strictly between the exact IQR fences, computed over all finite values."""
    return iqr_filter(read_table(spark, data_dir, "events"), "value")


def approx_event_value_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and IQR fences per event type, with an exact count of the rows within the fences."""
    return approximate_fences(
        read_table(spark, data_dir, "events"), "value", "event_type"
    )


def encode_users_by_event_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the user's event type distribution to each event, as an array of shares sorted by event type.

    Saves the fitted ``encoder``, which contains the lookup table and the event type names.
    """
    events = read_table(spark, data_dir, "events").drop("value")
    encoder = ClassShareEncoder(["user_id"], "event_type").fit(events)
    Store.for_job(spark, output_dir, "encode_users_by_event_type").save_model(
        "encoder", PipelineModel([encoder])
    )
    shares = F.expr(f"coalesce(class_shares, array_repeat(0D, {len(encoder.names)}))")
    return encoder.with_share_arrays(events, ["class_shares"]).withColumn(
        "class_shares", shares
    )
