"""Pixel arithmetic for DataFrame columns and NumPy arrays."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from winnowry.functions.numbers import div

# ITU-R 601 luma weights in thousandths, in the images' channel order (BGR).
LUMA_WEIGHTS = {"blue": 114, "green": 587, "red": 299}

# Pixels with a gray level above this threshold are treated as white background.
BACKGROUND_LEVEL = 250

OPAQUE = 255


def to_grayscale() -> Column:
    """Convert the ``red``, ``green`` and ``blue`` columns to a gray level, rounded half up."""
    luma = sum(weight * F.col(channel) for channel, weight in LUMA_WEIGHTS.items())
    return div(luma + 500, 1000).cast("int")


def gray_levels(bgr: np.ndarray) -> np.ndarray:
    """Convert a channels-last BGR array to gray levels, matching `to_grayscale`."""
    return (bgr @ np.array(list(LUMA_WEIGHTS.values()), np.int32) + 500) // 1000


def background_alpha(gray: Column, threshold: int = BACKGROUND_LEVEL) -> Column:
    """Return the alpha value: transparent for background pixels, opaque otherwise."""
    return F.when(gray > threshold, 0).otherwise(OPAQUE)
