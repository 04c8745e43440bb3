"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

_MIN_BYTES_PER_TASK = 2**19


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a locally mounted file system, such as a local disk or an NFS share."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder``, excluding dotfiles. Return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name for name in names if not name.startswith(".")]


def repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df``, which was read from ``path``, so that parsing can use the available cores.

    A scan cannot split a row group, so a single Parquet file with few row groups needs a shuffle.
    Larger inputs already have enough partitions and are returned unchanged.
    """
    spark = df.sparkSession
    if not is_file(spark, path):
        return df
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        num_row_groups = reader.getRowGroups().size()
    num_partitions = min(
        spark.sparkContext.defaultParallelism,
        input_file.getLength() // _MIN_BYTES_PER_TASK,
    )
    return df.repartition(num_partitions) if num_partitions > 2 * num_row_groups else df


def create(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def require_not_stream_sink(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is a streaming file sink, whose readers see only the files in its metadata log."""
    if exists(spark, f"{folder}/_spark_metadata"):
        raise ValueError(
            f"{folder} belongs to a stream; rows appended to it would stay invisible"
        )


class PathAllocator:
    """Allocates unused paths and restricts deletion to the paths it owns."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._claimed: set[str] = set()

    def claim(self, path: str) -> str:
        """Take ownership of ``path`` before writing to it. Raise if it already exists."""
        if exists(self._spark, path):
            raise FileExistsError(path)
        self._claimed.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete ``path`` only if this allocator owns it."""
        self.discard_inside(path, "")
        self._claimed.discard(path)

    def discard_inside(self, folder: str, name: str) -> None:
        """Delete ``name`` under ``folder`` only if this allocator owns ``folder``."""
        if folder in self._claimed:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{folder}/{name}")
            fs.delete(hadoop_path, True)

    @contextmanager
    def publishing(self, target: str) -> Iterator[str]:
        """Wrap :func:`publishing` and take ownership of ``target`` once it is published."""
        with publishing(self._spark, target) as staging_dir:
            yield staging_dir
        self._claimed.add(target)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``target`` on success.

    An interrupted write never creates ``target``, so the job is safe to retry. An existing ``target``
    is never overwritten.
    """
    target = target.rstrip("/")
    if exists(spark, target):
        raise FileExistsError(f"{target} already exists; choose a new folder")
    allocator = PathAllocator(spark)
    parent, sep, _ = target.rpartition("/")
    staging_dir = allocator.claim(f"{parent}{sep}_staging-{uuid.uuid4().hex}")
    try:
        yield staging_dir
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
        if exists(spark, target) or not fs.rename(
            hadoop_path, _resolve_hadoop_path(spark, target)[1]
        ):
            raise OSError(f"could not publish {staging_dir} as {target}")
    finally:
        allocator.discard(staging_dir)


@contextmanager
def adding_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging directory and move its data files into ``folder`` on success.

    This allows concurrent writers, which would delete each other's temporary files if they used append mode.
    """
    allocator = PathAllocator(spark)
    staging_dir = allocator.claim(f"{folder}/_staging-{uuid.uuid4().hex}")
    try:
        yield staging_dir
        for name in (
            name
            for name in list_entry_names(spark, staging_dir)
            if not name.startswith("_")
        ):
            fs, hadoop_path = _resolve_hadoop_path(spark, f"{staging_dir}/{name}")
            if not fs.rename(
                hadoop_path, _resolve_hadoop_path(spark, f"{folder}/{name}")[1]
            ):
                raise OSError(f"could not move {name} from {staging_dir} to {folder}")
    finally:
        allocator.discard(staging_dir)
