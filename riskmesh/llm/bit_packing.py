"""Bit packing of fixed-width integers, least significant bit first."""

from __future__ import annotations

import numpy as np


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack each id into `bits` bits, at most 32."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    # Eight ids fill exactly `bits` bytes, so every eighth id has the same bit offset in its group.
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for slot in range(8):
        first_byte, shift = divmod(slot * bits, 8)
        shifted = groups[:, slot].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions `[start, stop)`, reading only the bytes that contain them."""
    first_byte = start * bits // 8
    buffer = packed[first_byte : (stop * bits + 7) // 8]
    overlapping_words = np.ndarray(len(buffer), "<u8", buffer + bytes(8), strides=1)
    bit_offsets = np.arange(start, stop) * bits - 8 * first_byte
    shifted = overlapping_words[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint64)
    return (shifted & ((1 << bits) - 1)).astype("<u4")
