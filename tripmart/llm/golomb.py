"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

The format is one byte for the divisor's exponent, then all remainders in binary, then all quotients
in unary. Storing the two separately adds no overhead and allows vectorized decoding with NumPy.
"""

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Encode the deltas of a sorted, non-empty array of non-negative int64 values."""
    deltas = np.diff(values, prepend=0)
    width = max(int(values[-1] // len(values)).bit_length() - 1, 0)
    bits = np.unpackbits(deltas.astype(">u8").view(np.uint8)).reshape(-1, 64)
    unary_ends = np.cumsum((deltas >> width) + 1)
    unary = np.zeros(unary_ends[-1], np.uint8)
    unary[unary_ends - 1] = 1
    return (
        bytes([width]) + np.packbits(np.append(bits[:, 64 - width :], unary)).tobytes()
    )


def decode(payload: bytes, count: int) -> np.ndarray:
    """Decode the ``count`` values stored in ``payload``."""
    width = payload[0]
    stream = np.unpackbits(np.frombuffer(payload, np.uint8, offset=1))
    bits = np.zeros((count, 64), np.uint8)
    bits[:, 64 - width :] = stream[: count * width].reshape(count, width)
    remainders = np.packbits(bits).view(">u8").astype(np.int64)
    quotients = np.diff(np.flatnonzero(stream[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders)
