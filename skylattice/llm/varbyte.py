"""Variable-length encoding of 32-bit integers with separate control bytes (Stream VByte).

Each integer takes one to four little-endian data bytes. Its length minus one is stored in a two-bit
field, four fields per control byte, starting at the lowest bits (Lemire, Kurz and Rupp, 2018).
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables indexed by control byte: the byte lengths of its four values, and the bit masks that
# extract each value from a 32-bit word.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_MASKS = ((1 << 8 * _LENGTHS.astype(np.int64)) - 1).astype(np.uint32)


def control_size(count: int) -> int:
    return -(-count // 4)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    byte_mask = np.ones((len(values), 4), bool)
    fields = np.zeros(4 * control_size(len(values)), np.uint8)
    for byte_index in (1, 2, 3):
        byte_mask[:, byte_index] = needs_byte = values >= 1 << 8 * byte_index
        fields[: len(values)] += needs_byte
    control = fields[::4] | fields[1::4] << 2 | fields[2::4] << 4 | fields[3::4] << 6
    return control.tobytes(), values.view(np.uint8)[byte_mask.ravel()].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` packed integers using vectorized table lookups."""
    codes = np.frombuffer(control, np.uint8)
    lengths = _LENGTHS.take(codes, axis=0).ravel()[:count]
    if len(codes) != control_size(count) or lengths.sum() != len(data):
        raise ValueError("the control bytes do not match the data bytes")
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    # View the data as overlapping 32-bit words, one starting at each byte offset.
    words = np.ndarray(len(data), "<u4", data + bytes(4), strides=(1,))
    return words[offsets] & _MASKS.take(codes, axis=0).ravel()[:count]
