"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from fleetwake.sources.files import PathAllocator

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Intermediate checkpoint directory of the innermost active ``releasing_steps`` call.
_STEPS_FOLDER: ContextVar[str | None] = ContextVar("steps", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetwake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_parquet(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared directory and read it back to truncate its lineage.

    Parquet enables column pruning in downstream reads and gives the optimizer size statistics.
    """
    steps_dir = _STEPS_FOLDER.get()
    path = (
        f"{steps_dir}/{uuid.uuid4().hex}"
        if steps_dir
        else make_unique_path(frame.sparkSession, "step")
    )
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def releasing_steps(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to checkpoint its result, then delete its intermediate checkpoints."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = next(
            arg.sparkSession
            for arg in (*args, *kwargs.values())
            if isinstance(arg, DataFrame)
        )
        allocator = PathAllocator(spark)
        steps_dir = allocator.claim(make_unique_path(spark, "steps"))
        build_context = copy_context()
        build_context.run(_STEPS_FOLDER.set, steps_dir)
        try:
            return checkpoint_to_parquet(build_context.run(build, *args, **kwargs))
        finally:
            allocator.discard(steps_dir)

    return wrapper


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
