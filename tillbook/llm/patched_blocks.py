"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Based on Zukowski et al., "Super-scalar RAM-CPU cache compression", ICDE 2006. Each block of 256
values is stored as offsets from its minimum, using the bit width required by a chosen percentile
of those offsets. Values that need more bits are exceptions, whose high bits are stored separately.

All numbers are little-endian. The binary layout is, in order:

* the header: the value count (8 bytes) and the byte width of an exception's high bits (1 byte);
* the index: one entry per block plus an end sentinel, holding the block's minimum, first bit plane
  and first exception (4 bytes each), so that any block can be decoded independently;
* the 32-byte bit planes, each holding one bit of every value in a block, least significant first;
* each exception's position in its block (1 byte), followed by each exception's high bits.
"""

from __future__ import annotations

import math
import struct

import numpy as np

BLOCK_VALUES = 256
PERCENTILE = 90.0

_HEADER = struct.Struct("<QB")
_INDEX_ENTRY = np.dtype([("base", "<u4"), ("plane", "<u4"), ("exception", "<u4")])
_PLANE_BYTES = BLOCK_VALUES // 8


def encode_blocks(values: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Encode ``values`` with bit widths that fit at least ``percentile`` percent of each block."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_VALUES)
    blocks = np.concatenate([values, padding], dtype=np.uint32).reshape(
        -1, BLOCK_VALUES
    )
    bases = blocks.min(axis=1)
    blocks -= bases[:, None]
    rank = math.ceil(BLOCK_VALUES * percentile / 100) - 1
    _, widths = np.frexp(np.partition(blocks, rank, axis=1)[:, rank])

    overflow = blocks >> widths[:, None].astype(np.uint32)
    block_ids, positions = overflow.nonzero()
    high_bits = overflow[block_ids, positions]
    high_dtype = np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")

    index = np.zeros(len(blocks) + 1, _INDEX_ENTRY)
    index["base"][:-1] = bases
    index["plane"][1:] = widths.cumsum()
    index["exception"][1:] = np.bincount(block_ids, minlength=len(blocks)).cumsum()

    planes = np.empty((index["plane"][-1], _PLANE_BYTES), np.uint8)
    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            octets = (blocks >> bit).astype(np.uint8)
        active_blocks = np.flatnonzero(widths > bit)
        plane = np.packbits(
            octets[active_blocks] & (1 << bit % 8), axis=1, bitorder="little"
        )
        planes[index["plane"][active_blocks] + bit] = plane

    sections = [index, planes, positions.astype(np.uint8), high_bits.astype(high_dtype)]
    header = _HEADER.pack(len(values), high_dtype.itemsize)
    return b"".join([header, *(section.tobytes() for section in sections)])


def decode_blocks(
    encoded: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    count, high_bytes = _HEADER.unpack_from(encoded)
    stop = count if stop is None else stop
    if not 0 <= start <= stop <= count:
        raise IndexError(f"values {start} to {stop} are not among the {count} encoded")
    index = np.frombuffer(
        encoded, _INDEX_ENTRY, math.ceil(count / BLOCK_VALUES) + 1, _HEADER.size
    )
    body = np.frombuffer(encoded, np.uint8)[_HEADER.size + index.nbytes :]
    plane_bytes = int(index["plane"][-1]) * _PLANE_BYTES
    num_exceptions = int(index["exception"][-1])
    planes = body[:plane_bytes].reshape(-1, _PLANE_BYTES)
    positions = body[plane_bytes : plane_bytes + num_exceptions]
    high_bits = body[plane_bytes + num_exceptions :].view(f"<u{high_bytes}")

    first_block, start_offset = divmod(start, BLOCK_VALUES)
    index = index[first_block : math.ceil(stop / BLOCK_VALUES) + 1]
    widths = np.diff(index["plane"])
    blocks = np.zeros((len(widths), BLOCK_VALUES), np.uint32)
    for shift in range(0, widths.max(initial=0), 8):
        octets = np.zeros(blocks.shape, np.uint8)
        for bit in range(8):
            active_blocks = np.flatnonzero(widths > shift + bit)
            plane = planes[index["plane"][active_blocks] + shift + bit]
            octets[active_blocks] |= np.unpackbits(
                plane, axis=1, bitorder="little"
            ) * np.uint8(1 << bit)
        blocks |= octets.astype(np.uint32) << shift

    patches = slice(index["exception"][0], index["exception"][-1])
    block_ids = np.repeat(np.arange(len(widths)), np.diff(index["exception"]))
    blocks[block_ids, positions[patches]] |= (
        high_bits[patches].astype(np.uint32) << widths[block_ids]
    )
    blocks += index["base"][:-1, None]
    return blocks.ravel()[start_offset : start_offset + stop - start]
