"""Readers for a data directory, which stores each fleet table as a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.schemas import TABLE_SCHEMAS
from fleetwake.sources.files import repartition_for_parsing
from fleetwake.sources.topics import FolderTopic

# Jobs never read the wall clock. These are the default as-of timestamps for a data directory:
# the time its stores were dumped and the end of its raw topic.
STORE_DUMP_TIME = "2025-03-09T22:00:00Z"
RAW_TOPIC_END = "2025-03-10T02:00:00Z"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if needed to parallelize JSON parsing."""
    return repartition_for_parsing(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def read_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical telemetry table from the data directory."""
    return read_table(spark, data_dir, "telemetry_lake")


def get_archived_topic(data_dir: str, name: str) -> FolderTopic:
    """Return the named topic archive in the data directory."""
    return FolderTopic(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archived topic from the data directory as a stream."""
    return get_archived_topic(data_dir, name).read_stream(spark)
