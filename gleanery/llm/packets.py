"""Pack rows of small integers into packets, with one Spark row per destination shard.

Spark uses about 40 bytes for a row of three integers, several times the size of an n-gram's source
text. Varint-encoded in a packet (seven bits per byte), the same row takes about five bytes.
"""

import numpy as np
import pyarrow as pa

from gleanery.llm.texts import from_bytes_and_offsets, to_bytes_and_offsets

PACKET_SCHEMA = "shard int, size bigint, packed binary"


def encode_varints(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Encode non-negative integers as LEB128.

    Returns one binary value per slice between `bounds`, or a single value if `bounds` is omitted.
    """
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    buffer = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 127
        buffer[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return from_bytes_and_offsets(
        buffer, offsets[[0, -1] if bounds is None else bounds]
    ).cast("binary")


def decode_varints(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `encode_varints` into one flat integer array."""
    combined = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    buffer = np.frombuffer(to_bytes_and_offsets(combined)[0], np.uint8)
    positions = np.flatnonzero(buffer < 128)
    values = buffer[positions].astype(np.int64)
    indices = np.arange(len(positions))
    while len(pending := np.flatnonzero(buffer[positions - 1] > 127)):
        indices = indices[pending]
        positions = positions[pending] - 1
        values[indices] = values[indices] << 7 | buffer[positions] & 127
    return values


def encode_packets(rows: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Encode rows into one packet per distinct shard id.

    The first column is delta-encoded, so it must be non-decreasing.
    """
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    rows = rows.take(order, 0)
    shard_ids = shard_ids[order]
    bounds = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-2))
    starts = bounds[:-1]
    rows[1:, 0], rows[starts, 0] = np.diff(rows[:, 0]), rows[starts, 0]
    packed = encode_varints(rows.ravel(), bounds * rows.shape[1])
    target_shards = shard_ids[starts].astype(np.int32)
    return pa.record_batch(
        {"shard": target_shards, "size": np.diff(bounds), "packed": packed}
    )


def decode_packets(packets: pa.Table | pa.RecordBatch, num_columns: int) -> np.ndarray:
    """Decode all packets and return their rows concatenated in order."""
    rows = decode_varints(packets["packed"]).reshape(-1, num_columns)
    sizes = packets["size"].to_numpy()
    prefix_sums = np.append(0, np.cumsum(rows[:, 0]))
    rows[:, 0] = prefix_sums[1:] - np.repeat(
        prefix_sums[np.cumsum(sizes) - sizes], sizes
    )
    return rows
