"""Fixed-width bit packing of unsigned integers, least significant bit first.

A group of eight values fills exactly ``width`` bytes. The n-th value therefore has the same byte
offsets and shifts in every group, so packing and unpacking can be vectorised across groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tripledger.task_files import register_pickle_by_value

_GROUP_SIZE = 8


def packed_size(count: int, width: int) -> int:
    """Return the number of bytes needed for ``count`` values of ``width`` bits."""
    return (count * width + 7) // 8


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack ``values`` into ``width`` bits each, where ``width`` is between 1 and 32."""
    if len(values) and int(values.max()) >> width:
        raise ValueError(f"{values.max()} does not fit in {width} bits.")
    lanes = np.pad(values, (0, -len(values) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    packed = np.zeros((len(lanes), width), np.uint8)
    for lane, byte, shift in _iter_byte_overlaps(width):
        bits = lanes[:, lane] >> shift if shift >= 0 else lanes[:, lane] << -shift
        packed[:, byte] |= bits.astype(np.uint8)
    return packed.tobytes()[: packed_size(len(values), width)]


def unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values from ``data`` as unsigned 32-bit integers."""
    if len(data) < packed_size(count, width):
        raise ValueError(
            f"{len(data)} bytes cannot hold {count} values of {width} bits."
        )
    packed = np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % width)).reshape(
        -1, width
    )
    lanes = np.zeros((len(packed), _GROUP_SIZE), "<u4")
    for lane, byte, shift in _iter_byte_overlaps(width):
        bits = packed[:, byte].astype(np.uint32)
        lanes[:, lane] |= bits << shift if shift >= 0 else bits >> -shift
    lanes &= (1 << width) - 1
    return lanes.reshape(-1)[:count]


def _iter_byte_overlaps(width: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(lane, byte, shift)`` for every byte that each value in a group overlaps.

    ``shift`` is the bit offset of the byte's start from the value's start, and may be negative.
    """
    for lane in range(_GROUP_SIZE):
        first_bit = lane * width
        for byte in range(first_bit // 8, packed_size(lane + 1, width)):
            yield lane, byte, 8 * byte - first_bit


register_pickle_by_value(__name__)
