"""Dense, gap-free numbering in a given order, without a one-partition window.

A global ``row_number()`` with no partition moves every row to one task.
Instead rows are range-partitioned and sorted on the order columns, tagged
with their partition and position, written once to the shared checkpoint
folder (so both passes below read the same tags), counted per partition (one small row per partition reaches the
driver), and numbered as partition offset plus position within the
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import checkpoint_dir, materialize

_ROW_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def dense_sequence(df: DataFrame, order: list[str], name: str = "seq", start: int = 1,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order`` (which must be unique)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS))
    )
    ranged = materialize(ranged, "numbering")
    counts = {r["_part"]: r["count"] for r in ranged.groupBy("_part").count().collect()}
    offsets, total = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(part, 0)
    if not offsets:
        offsets = [0]
    offset_col = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1)
    return ranged.withColumn(name, offset_col + F.col("_row") + F.lit(start).cast("bigint")).drop(
        "_part", "_row")
