"""Per-group row numbering for skewed data, where one group may contain most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    nullifzero,
    pmod,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)

from assentry.workspace import get_max_parallelism

_COPIES_PER_CHUNK = 1000


def with_rank(
    df: DataFrame, group_col: str, size_col: str, id_cols: Sequence[Column]
) -> DataFrame:
    """Add a zero-based ``rank`` within each non-null group, in a hash order of ``id_cols``.

    ``size_col`` holds the group's row count. To handle skew, a group of n rows is hashed into
    sqrt(n) buckets. Each bucket is ranked separately and offset by the total size of the preceding
    buckets, so no window partition exceeds about sqrt(n) rows.
    """
    row_hash = xxhash64(*id_cols)
    df = df.withColumn("_bucket", pmod(row_hash, ceil(sqrt(size_col))))
    running_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_bucket")
    )
    offsets_df = (
        df.groupBy(group_col, "_bucket")
        .count()
        .select(group_col, "_bucket", (running_count - col("count")).alias("_shift"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(group_col, "_bucket").orderBy(row_hash, *id_cols)
    )
    joined_df = df.join(offsets_df, [group_col, "_bucket"])
    return joined_df.withColumn("rank", col("_shift") + rank_in_bucket - 1).drop(
        "_bucket", "_shift"
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, adding a ``copy`` index: null, 1, 2, ...

    Include ``copy`` in the ID columns of ``with_rank``, or identical rows will hash to one bucket.
    Rows with many copies are chunked and repartitioned first so no single task generates them all.
    """
    copies = col("copies")
    chunk_start = col("_first")
    chunk_offsets = explode(sequence(lit(0), copies - 1, lit(_COPIES_PER_CHUNK)))
    single_chunk_df = df.filter(copies <= _COPIES_PER_CHUNK).withColumn(
        "_first", lit(0)
    )
    multi_chunk_df = df.filter(copies > _COPIES_PER_CHUNK).withColumn(
        "_first", chunk_offsets
    )
    copy_indices = sequence(
        chunk_start, least(chunk_start + _COPIES_PER_CHUNK, copies) - 1
    )
    return (
        single_chunk_df.union(
            multi_chunk_df.repartition(get_max_parallelism(df.sparkSession))
        )
        .withColumn("copy", explode(copy_indices))
        .withColumn("copy", nullifzero("copy"))
        .drop("copies", "_first")
    )
