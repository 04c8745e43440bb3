"""Union DataFrames while tracking the source of each row."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_union(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a ``label_col`` column with each source's name."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
