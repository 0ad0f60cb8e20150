"""Session configuration: library-specific size limits and a SparkSession builder with suitable defaults."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer limit that can be overridden per session with ``--conf`` or ``spark.conf.set``."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum rows per group that a single task sorts or buffers; larger groups are split.
ROWS_PER_TASK = Setting("spark.quakesift.rowsPerTask", 200_000)
# Maximum measured size of a broadcast table; larger tables use a salted shuffle join.
BROADCAST_BYTES = Setting("spark.quakesift.broadcastBytes", 32 * 2**20)
# Maximum input size of a streaming micro-batch.
BYTES_PER_BATCH = Setting("spark.quakesift.bytesPerBatch", 8 * 2**30)
# Maximum number of label classes, and of levels across all one-hot encoded columns. Each becomes a column and the
# lists are held in memory, so exceeding either limit is an error.
MAX_CLASSES = Setting("spark.quakesift.maxClasses", 10_000)
MAX_LEVELS = Setting("spark.quakesift.maxLevels", 20_000)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every Column operation takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "quakesift") -> SparkSession.Builder:
    """Return a builder with the library defaults. The caller sets the master, memory and checkpoint directory."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)
