"""Utilities for mixing, sorting and factorizing arrays of 64-bit hashes."""

import numpy as np


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def extend_hash(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Return each sequence's hash after appending one value. The empty sequence has hash 0."""
    return mix(hashes + values + 0x9E3779B97F4A7C15)


def hash_sequences(matrix: np.ndarray) -> np.ndarray:
    """Hash each column of a matrix of 64-bit integers."""
    hashes = 0
    for row in matrix:
        hashes = extend_hash(hashes, row.view(np.uint64))
    return hashes


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Compute a fast ``argsort`` of unsigned 64-bit keys that mostly differ in their high bits.

    Plain sorting is vectorized, so each index is packed into its key's low bits. A merge sort, which is
    linear on nearly sorted input, then orders the keys that differed only in those bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    approx_order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    return approx_order[np.argsort(keys[approx_order], kind="stable")]


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in key order, and the zero-based dense rank of every input key."""
    order = argsort_keys(keys)
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = np.diff(keys[order])
    codes = np.empty(len(keys), np.int32)
    codes[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return order[is_group_start], codes
