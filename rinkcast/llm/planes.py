"""Byte-plane and bit-plane compression for unsigned integers.

Plane k holds byte k, or bit k, of every value. The high planes of small or similar numbers are
nearly constant, which a compressor can't exploit when they are interleaved with noisy low bytes.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

BYTE_PLANES, BIT_PLANES = 8, 1


def compress_planes(
    values: np.ndarray, plane_bits: int = BYTE_PLANES, level: int = 3
) -> list[bytes]:
    """Return one checksummed zstandard frame per plane, from the lowest to the highest nonzero."""
    values = np.ascontiguousarray(values, values.dtype.newbyteorder("<"))
    byte_planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    if plane_bits == BYTE_PLANES:
        planes = byte_planes[: -(-n_bits // 8)]
    else:
        planes = [
            np.packbits(byte_planes[bit // 8] >> bit % 8 & 1) for bit in range(n_bits)
        ]
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    return [compressor.compress(np.ascontiguousarray(plane)) for plane in planes]


def decompress_planes(
    frames: Sequence[bytes], count: int, dtype: np.dtype, plane_bits: int = BYTE_PLANES
) -> np.ndarray:
    """Decode ``count`` values from ``compress_planes`` output. ``dtype`` must be little-endian."""
    value_bytes = np.zeros((count, dtype.itemsize), np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    for plane_idx, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        if plane_bits == BYTE_PLANES:
            value_bytes[:, plane_idx] = plane
        else:
            value_bytes[:, plane_idx // 8] |= (
                np.unpackbits(plane, count=count) << plane_idx % 8
            )
    return value_bytes.view(dtype).ravel()
