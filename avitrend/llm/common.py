"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Text bytes that a Python task turns into word lists at one time.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed(documents: DataFrame, *kept: str) -> DataFrame:
    """``documents`` with all columns but ``kept`` in one struct, so that their names clash with no others."""
    rest = [F.col(f"`{name}`") for name in documents.columns if name not in kept]
    return documents.select(*kept, F.struct(*rest or [F.lit(0).alias("_")]).alias("_rest"))


def unpacked(rows: DataFrame, columns: list[str], *kept: str) -> DataFrame:
    """The columns that :func:`packed` was given, in their order."""
    return rows.select(*(F.col(name) if name in kept else F.col("_rest").getField(name).alias(name) for name in columns))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def gapless_ranks(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, large groups in many tasks.

    Each group is cut into hashed slices.  Rows are numbered within their
    slice and moved up by the number of rows in the slices before it, so no
    task holds a whole group.  ``keys`` must not be null, and ``rows`` should
    be a stored table, since it is read twice.
    """
    slices = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(shuffle_partitions(rows.sparkSession))))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (slices.groupBy(*keys, "_slice").count()
              .select(*keys, "_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*keys, "_slice").orderBy(*order)
    return (slices.withColumn("_rank", F.row_number().over(within) - 1)
            .join(before, [*keys, "_slice"])
            .withColumn(name, (F.col("_rank") + F.col("_before")).cast("long"))
            .drop("_slice", "_rank", "_before"))
