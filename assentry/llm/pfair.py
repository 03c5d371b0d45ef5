"""Parallel proportionate-fair (Pfair) scheduling of blocks from weighted sources.

Block i of a source with weight w has release time floor(i / w) and deadline ceil((i + 1) / w).
Earliest-deadline-first (EDF) scheduling meets every deadline, so after t slots each source's block
count differs from w * t by less than one (Baruah, Cohen, Plaxton and Varvel, 1996).

EDF is sequential, but its state can be reconstructed at any slot. The queue length depends only on
the weights. The queue contents follow from the last time the queue had each length, since at that
time all but the latest-deadline blocks had been scheduled. The first pass records those times for
each chunk of slots, and the second schedules the chunks independently.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, collect_list, explode, lead, sequence

from assentry.llm.texts import map_batches
from assentry.workspace import get_max_parallelism

_SCHEDULE_COLUMNS = ("slot", "number", "block", "release", "deadline")


def build_schedule(
    spark: SparkSession,
    shares: Sequence[int],
    num_slots: int,
    least_stretch: int = 4096,
) -> DataFrame:
    """Return (slot, number, block, release, deadline) for the first ``num_slots`` slots.

    ``shares`` must be positive. ``number`` is the source's index in ``shares`` and breaks deadline
    ties. Slots are processed in chunks of about sqrt(num_slots), with ``least_stretch`` as the
    minimum chunk size. The chunk size does not affect the result.
    """
    chunk_size = max(least_stretch, len(shares), math.isqrt(num_slots))
    num_chunks = -(-num_slots // chunk_size)
    num_partitions = max(min(num_chunks, get_max_parallelism(spark)), 1)

    def get_chunk_slots(chunk: int) -> range:
        return range(
            max(chunk * chunk_size, 0), min((chunk + 1) * chunk_size, num_slots)
        )

    def compute_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in (
            chunk_id for batch in batches for chunk_id in batch["id"].to_pylist()
        ):
            last_seen = compute_queue_history(shares, get_chunk_slots(chunk - 1))
            yield {
                "since": [chunk] * len(last_seen),
                "time": [*last_seen.values()],
                "waiting": [*last_seen],
            }

    def schedule_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            assignments = earliest_deadline_first(
                shares, get_chunk_slots(row["stretch"]), row["history"]
            )
            yield dict(zip(_SCHEDULE_COLUMNS, zip(*assignments)))

    chunks_df = spark.range(num_chunks, numPartitions=num_partitions)
    queue_lengths_df = map_batches(
        chunks_df, compute_histories, "since long, time long, waiting long"
    )
    next_since = lead("since", 1, num_chunks).over(
        Window.partitionBy("waiting").orderBy("since")
    )
    histories_df = (
        queue_lengths_df.withColumn("until", next_since - 1)
        .withColumn("stretch", explode(sequence("since", "until")))
        .repartition(num_partitions, "stretch")
        .groupBy("stretch")
        .agg(collect_list(array("time", "waiting")).alias("history"))
    )
    return map_batches(
        histories_df,
        schedule_chunks,
        ", ".join(f"{name} long" for name in _SCHEDULE_COLUMNS),
    )


def compute_queue_history(shares: Sequence[int], slots: range) -> dict[int, int]:
    """Map each queue length to the last time it occurs in ``[slots.start, slots.stop]``."""
    period = sum(shares)
    queue_length = -slots.start
    release_counts = Counter()
    for share in shares:
        blocks = range(
            -(-slots.start * share // period), -(-slots.stop * share // period)
        )
        queue_length += blocks.start
        release_counts.update(block * period // share for block in blocks)
    last_seen = {queue_length: slots.start}
    for slot in slots:
        queue_length += release_counts[slot] - 1
        last_seen[queue_length] = slot + 1
    return last_seen


def earliest_deadline_first(
    shares: Sequence[int], slots: range, history: Iterable[Sequence[int]] = ()
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the EDF assignment (slot, source, block, release, deadline) for each slot.

    ``history`` holds the latest (time, queue length) for each length seen up to ``slots.start``.
    """
    period = sum(shares)
    releases_by_slot = defaultdict(list)
    ready_queue = []

    def schedule_release(source: int, block: int, now: int) -> None:
        release, deadline = _get_scheduling_window(block, shares[source], period)
        releases_by_slot[max(release, now)].append((deadline, source, block, release))

    for source, block in enumerate(
        _count_blocks_scheduled_before(slots.start, shares, history)
    ):
        schedule_release(source, block, slots.start)
    for slot in slots:
        for entry in releases_by_slot.pop(slot, ()):
            heapq.heappush(ready_queue, entry)
        deadline, source, block, release = heapq.heappop(ready_queue)
        yield slot, source, block, release, deadline
        schedule_release(source, block + 1, slot + 1)


def _count_blocks_scheduled_before(
    slot: int, shares: Sequence[int], history: Iterable[Sequence[int]]
) -> list[int]:
    """Count each source's blocks scheduled before ``slot``: all those due, plus at most one."""
    period = sum(shares)
    block_counts = [slot * share // period for share in shares]
    not_due = [
        (*_get_scheduling_window(block_counts[i], share, period), i)
        for i, share in enumerate(shares)
    ]
    not_due.sort(reverse=True)
    ready_queue = []
    for time, queue_length in sorted(history):
        while not_due and not_due[-1][0] < time:
            _, deadline, source = not_due.pop()
            heapq.heappush(ready_queue, (deadline, source))
        while len(ready_queue) > queue_length:
            _, source = heapq.heappop(ready_queue)
            block_counts[source] += 1
    return block_counts


def _get_scheduling_window(block: int, share: int, period: int) -> tuple[int, int]:
    """Return a block's release time and deadline."""
    return block * period // share, -(-(block + 1) * period // share)
