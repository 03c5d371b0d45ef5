"""Compressed columnar encoding for shuffling many small records, with one row per target shard.

An n-gram takes about 30 shuffle bytes as a Spark row, but only about 4 when sorted, delta-encoded
and compressed in a batch.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

from assentry.llm.arrays import hash64, find_runs

_HEADER = struct.Struct("<3sq")
_PENDING_RECORDS = 1 << 21


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return (hash64(keys) % num_shards).astype(np.int64)


def group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (shard ID, record indices) for each non-empty shard, preserving record order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for start, length in zip(*find_runs(shard_ids[order])):
        yield int(shard_ids[order[start]]), order[start : start + length]


def pack(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Serialize ascending keys and value columns, compressing each byte plane as its own block."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for column in (np.diff(keys, prepend=0), *columns):
        chunks.append(
            compressor.compress(_HEADER.pack(column.dtype.str.encode(), len(column)))
        )
        for plane in (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        ):
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack`` into the original arrays."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    offset = 0
    columns = []
    while offset < len(data):
        dtype_code, length = _HEADER.unpack_from(data, offset)
        column = np.empty(length, dtype_code.decode())
        planes = np.frombuffer(data, np.uint8, column.nbytes, offset + _HEADER.size)
        for byte_index, plane in enumerate(planes.reshape(column.itemsize, length)):
            column.view(np.uint8)[byte_index :: column.itemsize] = plane
        columns.append(column)
        offset += _HEADER.size + column.nbytes
    return [np.cumsum(columns[0]), *columns[1:]]


def encode_shard_records(
    shard_ids: np.ndarray, keys: np.ndarray, *columns: np.ndarray
) -> dict[str, list]:
    """Pack records by shard into ``shard`` and ``records`` columns. Keys must be ascending."""
    encoded = {"shard": [], "records": []}
    for shard_id, indices in group_by_shard(shard_ids):
        encoded["shard"].append(shard_id)
        encoded["records"].append(
            pack(*(column[indices] for column in (keys, *columns)))
        )
    return encoded


def sum_by_key(batches: Iterable[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum values by key across (keys, values, ...) batches, returning keys in ascending order.

    Batches are merged incrementally, so memory use scales with the number of distinct keys.
    """

    def merge_batches(batches: list[list[np.ndarray]]) -> list[np.ndarray]:
        keys, *columns = map(np.concatenate, zip(*batches))
        order = np.argsort(keys, kind="stable")
        starts, _ = find_runs(keys := keys[order])
        return [
            keys[starts],
            *(np.add.reduceat(column[order], starts) for column in columns),
        ]

    buffer, num_pending = [], 0
    for batch in batches:
        buffer.append(batch)
        num_pending += len(batch[0])
        if num_pending > _PENDING_RECORDS:
            buffer, num_pending = [merge_batches(buffer)], 0
    return merge_batches(buffer)
