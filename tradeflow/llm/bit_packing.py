"""Fixed-width bit packing for unsigned integers. Value i starts at bit i * width, low bits first."""

import numpy as np

MAX_WIDTH = 32
_WORD_BYTES = 8


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack values below 2 ** `width` into ceil(len(values) * width / 8) bytes."""
    bits = np.unpackbits(values.astype("<u4").view(np.uint8), bitorder="little")
    return np.packbits(
        bits.reshape(-1, MAX_WIDTH)[:, :width], bitorder="little"
    ).tobytes()


def unpack_bits(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """Unpack values `start` to `end` (exclusive), using one unaligned load, shift and mask each."""
    unaligned_words = np.ndarray(
        len(packed), "<u8", packed + bytes(_WORD_BYTES), strides=1
    )
    bit_offsets = np.arange(start * width, end * width, width)
    return (
        (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64))
        & ((1 << width) - 1)
    ).astype("<u4")
