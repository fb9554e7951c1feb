"""Zstandard compression dictionary training."""

import zlib

import zstandard

# Approximate minimum sample count and total size that zstandard requires for training.
_MIN_SAMPLES, _MIN_BYTES = 8, 1 << 10


def train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most `max_bytes` bytes. The result is independent of sample order.

    If there is too little training data, the concatenated samples are used as the dictionary.
    """
    samples = sorted(
        set(samples) - {b""}, key=lambda sample: (zlib.crc32(sample), sample)
    )
    if len(samples) < _MIN_SAMPLES or sum(map(len, samples)) < _MIN_BYTES:
        return b"".join(samples)[:max_bytes]
    return zstandard.train_dictionary(
        max_bytes, samples, k=200, d=8, level=3
    ).as_bytes()
