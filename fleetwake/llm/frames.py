"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetwake.llm.arrays import SLICE_BYTES, release_memory, slices
from fleetwake.sources.files import repartition_for_parsing
from fleetwake.sources.tables import table_path

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory, with enough partitions to use the available cores."""
    path = table_path(data_dir, name)
    return repartition_for_parsing(spark.read.parquet(path), path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_text(docs_df: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated_df = docs_df.withColumn("text", text)
    if "n_chars" not in docs_df.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", F.length("text").cast(docs_df.schema["n_chars"].dataType)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a limit.

    Each batch is copied several times off-heap, so with long texts Spark's default costs hundreds of megabytes
    per task. The setting is not restored afterwards because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def make_text_udf(
    func: Callable[..., Mapping[str, Sequence]],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap ``func(texts, *other_columns)`` in an Arrow UDF that returns a struct matching ``schema_ddl``.

    ``func`` receives Arrow arrays with about ``slice_bytes`` of complete texts and returns one sequence
    per field. Columns not passed to the UDF stay in the JVM.
    """
    limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_slice(columns: Sequence[pa.Array], row_slice: slice) -> pa.StructArray:
        result = func(*(column[row_slice] for column in columns))
        return pa.StructArray.from_arrays(
            [pa.array(result[field.name], field.type) for field in arrow_fields],
            fields=arrow_fields,
        )

    def process_batch(batch: pa.StructArray) -> pa.StructArray:
        columns = batch.flatten()
        results = [
            process_slice(columns, row_slice)
            for row_slice in slices(columns[0], slice_bytes)
        ]
        return results[0] if len(results) == 1 else pa.concat_arrays(results)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(process_batch, batches)
        release_memory()

    # Mark as nondeterministic, or the optimizer copies the UDF into filters on its result and evaluates it twice.
    text_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    return lambda *columns: text_udf(F.struct(*columns))
