"""Range-clustered Parquet layouts for data skipping.

When each file covers its own range of a column, a filter on that column can skip nearly all files
and row groups using their min/max statistics.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_by_range(
    df: DataFrame, column: str, num_files: int | None = None
) -> DataFrame:
    """Range-partition and sort rows read from a table so that the output files are ordered by ``column``.

    The range key is the column, then ``row_id``, then the input position. This spreads a hot value over
    several adjacent files instead of one oversized file, even if its rows are exact duplicates.
    If ``num_files`` is omitted, adaptive query execution sizes the partitions.
    """
    partition_args = () if num_files is None else (num_files,)
    return (
        df.withColumn("input_position", F.monotonically_increasing_id())
        .repartitionByRange(*partition_args, column, "row_id", "input_position")
        .drop("input_position")
        .sortWithinPartitions(column)
    )


def get_file_ranges(written_df: DataFrame, column: str) -> DataFrame:
    """Return the column's minimum (``low``) and maximum (``high``) for each ``file`` with non-null values."""
    return (
        written_df.filter(f"{column} IS NOT NULL")
        .groupBy(F.col("_metadata.file_name").alias("file"))
        .agg(F.min(column).alias("low"), F.max(column).alias("high"))
    )


def verify_clustered(written_df: DataFrame, column: str) -> None:
    """Raise if two files' ranges overlap beyond a boundary value. Collects one row per file to the driver."""
    ranges = sorted(
        get_file_ranges(written_df, column).collect(),
        key=lambda row: (row.low, row.high),
    )
    for previous, current in pairwise(ranges):
        if current.low < previous.high:
            raise RuntimeError(
                f"files {previous.file} and {current.file} overlap in {column}"
            )
