"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are encoded in blocks of 128, as deltas from the block's minimum. The block layout is:

| Part | Bytes |
| --- | --- |
| minimum (little-endian), `width`, number of `exceptions`, `high_bytes` | 4, 1, 1, 1 |
| low `width` bits of all deltas, as 128-bit bit planes, least significant first | 16 × width |
| positions of the exceptions (deltas that need more bits) | exceptions |
| high bits of the exceptions, as byte planes, least significant first | exceptions × high_bytes |

Processing is vectorised across blocks: each is a matrix row, with every part padded to its maximum length.
"""

import math

import numpy as np

BLOCK_SIZE = 128
_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _part_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return one mask per block part that selects the stored bytes and excludes padding."""
    exceptions = headers["exceptions"].astype(np.int16)
    lengths = [
        np.full(len(headers), _HEADER_DTYPE.itemsize),
        headers["width"].astype(np.int16) * _BIT_PLANE_BYTES,
        exceptions,
    ]
    lengths += [
        exceptions * (headers["high_bytes"] > byte)
        for byte in range(headers["high_bytes"].max())
    ]
    return [
        np.arange(length.max(), dtype=np.int16) < length[:, None] for length in lengths
    ]


def _restore_padding(stored: np.ndarray, mask: np.ndarray) -> np.ndarray:
    matrix = np.zeros(mask.shape, np.uint8)
    matrix[mask] = stored
    return matrix


def pack(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array and return the packed bytes and the size of each block.

    Each block uses the minimum bit width that fits `percentile` percent of its deltas. A partial final
    block is padded with its last value.
    """
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    ordered = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = ordered[:, 0]
    headers["width"] = _bit_lengths(
        ordered[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - ordered[:, 0]
    )
    headers["high_bytes"] = (
        _bit_lengths(ordered[:, -1] - ordered[:, 0]) - headers["width"] + 7
    ) // 8

    deltas = blocks - ordered[:, :1]
    high_bits = (deltas >> headers["width"][:, None]).ravel()
    exception_indices = np.flatnonzero(high_bits > 0)
    headers["exceptions"] = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )

    bit_planes = np.empty(
        (len(blocks), headers["width"].max(), _BIT_PLANE_BYTES), np.uint8
    )
    for bit in range(bit_planes.shape[1]):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        bit_planes[:, bit] = np.packbits(
            delta_bytes & (1 << bit % 8), bitorder="little"
        ).reshape(-1, _BIT_PLANE_BYTES)

    masks = _part_masks(headers)
    patches = high_bits[exception_indices]
    patch_bytes = np.repeat(headers["high_bytes"], headers["exceptions"])
    byte_planes = (
        (patches[patch_bytes > byte] >> 8 * byte) & 0xFF
        for byte in range(headers["high_bytes"].max())
    )
    exception_parts = [exception_indices % BLOCK_SIZE, *byte_planes]
    padded_parts = [
        headers.view(np.uint8).reshape(masks[0].shape),
        bit_planes.reshape(masks[1].shape),
    ]
    mask = np.hstack(masks)
    return np.hstack(
        [*padded_parts, *map(_restore_padding, exception_parts, masks[2:])]
    )[mask].tobytes(), mask.sum(axis=1)


def unpack(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks delimited by the byte `offsets` in `data`."""
    headers = (
        data[offsets[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    masks = _part_masks(headers)
    matrix = _restore_padding(data[offsets[0] : offsets[-1]], np.hstack(masks))
    _, bit_planes, positions, *byte_planes = np.hsplit(
        matrix, np.cumsum([mask.shape[1] for mask in masks[:-1]])
    )

    values = np.repeat(headers["minimum"], BLOCK_SIZE)
    max_width = int(headers["width"].max())
    for start_bit in range(0, max_width, 8):
        delta_bytes = np.zeros(len(values), np.uint8)
        for bit in range(start_bit, min(start_bit + 8, max_width)):
            bit_plane = bit_planes[
                :, bit * _BIT_PLANE_BYTES : (bit + 1) * _BIT_PLANE_BYTES
            ]
            delta_bytes |= np.unpackbits(
                bit_plane.ravel(), bitorder="little"
            ) * np.uint8(1 << bit % 8)
        values += delta_bytes.astype(np.uint32) << start_bit

    patch_mask = masks[2]
    block_ids = np.repeat(np.arange(len(headers)), headers["exceptions"])
    patches = np.zeros(patch_mask.shape, np.uint32)
    for byte, byte_plane in enumerate(byte_planes):
        patches[:, : byte_plane.shape[1]] |= byte_plane.astype(np.uint32) << 8 * byte
    values[block_ids * BLOCK_SIZE + positions[patch_mask]] += (
        patches[patch_mask] << headers["width"][block_ids]
    )
    return values
