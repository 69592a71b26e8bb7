"""Int8 vector quantization, with a bound on the resulting error in direction.

Distances are chord distances between unit vectors. They satisfy the triangle inequality, so a pair's true distance
differs from its quantized distance by at most the sum of the two error bounds.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, greatest, rint, transform

from tillbook.llm.expressions import let

_INT8_MAX = 127
# Allows for floating-point error.
_MARGIN = 1e-6


def quantize_vector(vector: Column | str) -> Column:
    """Quantize a finite, nonzero vector to int8, scaling its largest absolute component to 127."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    return let(
        max_abs,
        lambda scale: transform(
            vector, lambda value: rint(value / scale * _INT8_MAX).cast("byte")
        ),
    )


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def quantization_error_bounds(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the maximum distance of each normalized ``quantize_vector`` result from its original unit vector.

    Each component is off by at most half a quantization step, which bounds the sine of the angle between the two.
    """
    half_step = np.abs(unit_vectors).max(axis=1) / (2 * _INT8_MAX)
    squared_sine = np.minimum(unit_vectors.shape[1] * half_step**2, 1)
    return chord_distance(np.sqrt(1 - squared_sine)) + _MARGIN
