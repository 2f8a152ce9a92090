"""Row numbers and tiles over a global order without gathering unbounded rows into one task.

A window without partitions would move every row into one task.  Instead the
rows are sorted with a range-partitioned sort (Spark samples the
sort keys and splits the key space evenly, so even heavily tied leading keys
are spread when a unique tie-break follows), numbered inside each sorted
partition, and shifted by the sizes of the partitions before them.  The sorted
and numbered rows are stored in the shared folder first, so every later
step finds the same numbers even if tasks are retried or the plan is
re-run.  They are stored as Parquet, which takes a fraction of a checkpoint's space.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partition_by: Sequence[str] = (), count_name: str | None = None, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... in ``order`` (within each ``partition_by`` group) as an integer of type ``kind``.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.  ``count_name`` also adds the size of the
    row's group.
    """
    part_cols = [F.col(c) for c in partition_by]
    numbered = (df.orderBy(*part_cols, *order)
                  .withColumn("_pid", F.spark_partition_id())
                  .withColumn("_mid", F.monotonically_increasing_id()))
    stable = stored(numbered, "ranked")

    per_slice = (stable.groupBy("_pid", *partition_by)
                       .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    w = Window.partitionBy(*partition_by).orderBy("_pid")
    per_slice = per_slice.withColumn("_offset", F.coalesce(
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if count_name:
        per_slice = per_slice.withColumn(
            "_total", F.sum("_n").over(Window.partitionBy(*partition_by)))
    if not partition_by:
        # One row per sorted partition: bounded by the partition count.
        per_slice = F.broadcast(per_slice)
    out = stable.join(per_slice, ["_pid", *partition_by], "inner")
    out = out.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast(kind))
    if count_name:
        out = out.withColumn(count_name, F.col("_total").cast("bigint"))
    return out.drop("_pid", "_mid", "_n", "_first", "_offset", "_total")


def tile_of(rank: Column, total: Column, tiles: int) -> Column:
    """Tile 1..``tiles`` of 1-based ``rank`` among ``total`` rows, as ``ntile`` splits them.

    Tiles are as even as possible and earlier tiles take the extra rows.
    """
    q = F.floor(total / F.lit(tiles)).cast("bigint")
    r = (total % F.lit(tiles)).cast("bigint")
    big = r * (q + 1)
    first_part = F.floor((rank - 1) / (q + 1)) + 1
    second_part = r + F.floor((rank - 1 - big) / F.nullif(q, F.lit(0))) + 1
    return F.when(rank <= big, first_part).otherwise(second_part).cast("int")


def global_tiles(df: DataFrame, order: Sequence[Column], tiles: int, name: str,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = the ``tiles``-quantile bucket of each row in ``order``."""
    ranked = global_row_number(df, order, name="_rank", partition_by=partition_by, count_name="_count")
    return ranked.withColumn(name, tile_of(F.col("_rank"), F.col("_count"), tiles)).drop("_rank", "_count")
