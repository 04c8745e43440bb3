"""Topics: keyed message logs backed by Kafka or by a directory of Parquet files.

Both backends read and write :data:`fleetwake.schemas.MESSAGE_SCHEMA`, so every job runs
unchanged against a live broker or an archive.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetwake.operators.ranking import with_row_number
from fleetwake.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA
from fleetwake.sources import files
from fleetwake.workspace import cached, checkpoint_to_parquet

DEFAULT_BROKERS = "localhost:9092"
SEND_BATCH_RECORDS = 1_000_000

_SPLITTING_OPTIONS = ("minPartitions", "maxRecordsPerPartition")


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files.

    By default a micro-batch reads all pending files, so file order does not matter. Set
    ``files_per_batch`` only if the files were written in arrival order.
    """

    path: str
    files_per_batch: int | None = None

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the topic's path exists."""
        return files.exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a stream, tolerating files deleted by retention."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
            ignoreMissingFiles=True, recursiveFileLookup=True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not files.is_file(spark, self.path):
            return reader.parquet(self.path)
        # The streaming file source requires a directory or glob, so wrap a single file name in a brace glob.
        parent, sep, name = self.path.rpartition("/")
        return files.repartition_for_parsing(
            reader.parquet(f"{parent}{sep}{{{name}}}"), self.path
        )

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each record exactly once."""
        return records.writeStream.format("parquet").option("path", self.path)

    def publish(self, records: DataFrame) -> None:
        """Append a batch of records."""
        files.require_not_stream_sink(records.sparkSession, self.path)
        records.write.mode("append").parquet(self.path)

    def commit(self, records: DataFrame, name: str) -> None:
        """Atomically append a batch of records, using ``name`` as the idempotency key."""
        spark = records.sparkSession
        target = f"{self.path}/{name}"
        files.require_not_stream_sink(spark, self.path)
        if not files.exists(spark, target):
            with files.publishing(spark, target) as staging_dir:
                records.write.parquet(staging_dir)

    def backlog(self, spark: SparkSession, checkpoint: str, progress: dict) -> int:
        """Count the messages in files that a query has not yet processed, given its source progress."""
        processed_files = (
            spark.read.schema("path string, batchId bigint")
            .json(f"{checkpoint}/sources/0")
            .where(F.col("batchId") <= progress["endOffset"]["logOffset"])
        )
        counts_by_file = (
            self.read(spark)
            .select(F.input_file_name().alias("path"))
            .groupBy("path")
            .count()
        )
        return (
            counts_by_file.join(processed_files, "path", "left_anti")
            .selectExpr("zeroifnull(sum(count))")
            .first()[0]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package on the classpath.

    ``options``, such as ``startingOffsets`` or ``maxOffsetsPerTrigger``, are passed to the connector.
    """

    name: str
    brokers: str = DEFAULT_BROKERS
    options: Mapping[str, str] = field(default_factory=dict)
    splits_partitions: bool = True

    def unsplit(self) -> "KafkaTopic":
        """Return a copy that reads each Kafka partition in a single task, preserving per-key ordering."""
        return replace(self, splits_partitions=False)

    def exists(self, spark: SparkSession) -> bool:
        """Always return True, as Kafka topics are assumed to be created in advance."""
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the broker as a batch."""
        return from_kafka(
            spark.read.format("kafka").options(**self.read_options(spark)).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a stream, tolerating offsets deleted by retention."""
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**self.stream_options(spark))
            .load()
        )

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer with at-least-once delivery, the strongest guarantee the Kafka sink offers."""
        return (
            to_kafka(records)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def publish(self, records: DataFrame) -> None:
        """Append a batch of records, preserving arrival order within each key."""
        for batch_df in iter_send_batches(records):
            to_kafka(batch_df).write.format("kafka").options(
                **self.write_options()
            ).save()

    def commit(self, records: DataFrame, name: str) -> None:
        """Append a batch of records. Not idempotent: ``name`` is ignored, so a retry produces duplicates."""
        self.publish(records)

    def backlog(self, spark: SparkSession, checkpoint: str, progress: dict) -> int:
        """Return a query's total consumer lag in offsets, given its source progress."""
        end_offsets = progress["endOffset"][self.name]
        latest_offsets = progress["latestOffset"][self.name]
        return sum(
            offset - end_offsets.get(partition, 0)
            for partition, offset in latest_offsets.items()
        )

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        """Return connector read options. By default, large partitions are split across tasks by offset range."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }
        return {
            key: value
            for key, value in options.items()
            if self.splits_partitions or key not in _SPLITTING_OPTIONS
        }

    def stream_options(self, spark: SparkSession) -> dict[str, str]:
        """Return connector options for streaming reads. New queries start from the latest offsets by default."""
        return {"startingOffsets": "latest", **self.read_options(spark)}

    def write_options(self) -> dict[str, str]:
        """Return connector write options."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }


Topic = FolderTopic | KafkaTopic

# Topics used by the fleet's producers and consumers.
RAW_TOPIC = KafkaTopic("rover.telemetry.raw")
CLEAN_TOPIC = KafkaTopic("rover.telemetry.clean")
ALERT_TOPIC = KafkaTopic("rover.alerts")


def iter_send_batches(
    records: DataFrame, max_per_key: int = SEND_BATCH_RECORDS
) -> Iterator[DataFrame]:
    """Yield batches to send sequentially, each partitioned by key and sorted in arrival order.

    Kafka preserves per-key ordering only within a single producer. Each batch holds at most ``max_per_key``
    records per key, so no task has to sort and send all the records of a hot key.
    """

    def repartition_and_sort(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.select(records.columns)
            .repartition("msg_key")
            .sortWithinPartitions(*ARRIVAL_ORDER)
        )

    with cached(records):
        max_key_count = (
            records.groupBy("msg_key")
            .count()
            .selectExpr("zeroifnull(max(count))")
            .first()[0]
        )
        if max_key_count <= max_per_key:
            yield repartition_and_sort(records)
            return
        numbered = checkpoint_to_parquet(
            with_row_number(records, ["msg_key"], ARRIVAL_ORDER, "position")
        )
    for start in range(0, max_key_count, max_per_key):
        yield repartition_and_sort(
            numbered.where(F.col("position").between(start + 1, start + max_per_key))
        )


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema."""
    return df.selectExpr(
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS msg_time",
        "CAST(partition AS bigint) AS partition_id",
        "offset AS msg_offset",
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows. Kafka assigns the partition, offset and timestamp."""
    return records.selectExpr("msg_key AS key", "msg_value AS value")


def topic_at(address: str) -> Topic:
    """Build a topic from ``kafka://host:port[,host:port]/name[?option=value]``; treat other addresses as paths."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    if not (name := url.path.strip("/")):
        raise ValueError(f"{address} names no topic")
    return KafkaTopic(name, url.netloc or DEFAULT_BROKERS, dict(parse_qsl(url.query)))
