"""Tiled pairwise comparison within groups, without materializing a row per pair.

Each group is split into blocks of bounded size. A tile pairs two blocks, or one block with itself.
A task processes one tile at a time and returns only per-member results, so no task or shuffle ever
holds a whole large group or its pairs.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from assentry.workspace import get_max_parallelism, add_package_to_worker_path


def compare_in_tiles(
    members: DataFrame,
    group_keys: Sequence[str],
    block_id: Column,
    num_partner_blocks: Column,
    compare_fn: Callable[[pa.Table, int], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to every tile.

    Each row's ``block_id`` is paired with every block id below ``num_partner_blocks``.
    ``compare_fn`` receives the tile's rows and the offset of its second block. The offset is 0 for
    a single-block tile, whose rows should be compared with each other.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        second_block_offset = len(tile) - pc.sum(tile["_is_second"]).as_py()
        return compare_fn(
            tile.sort_by("_is_second").combine_chunks(), second_block_offset
        )

    spark = members.sparkSession
    add_package_to_worker_path(spark)
    tiles = members.withColumn(
        "_partner", explode(sequence(lit(0), num_partner_blocks - 1))
    )
    tiles = tiles.withColumns(
        {
            "_first": least(block_id, "_partner"),
            "_second": greatest(block_id, "_partner"),
            "_is_second": block_id >= col("_partner"),
        }
    ).drop("_partner")
    tile_keys = [*group_keys, "_first", "_second"]
    return (
        tiles.repartition(get_max_parallelism(spark), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(process_tile, schema)
    )
