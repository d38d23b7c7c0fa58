"""Image resizing and conversion to model input tensors. Pixels are ``(height, width, 3)`` BGR bytes."""

from typing import NamedTuple

import numpy as np

CANVAS_SIZE = 224
# Per-channel means (BGR) that the models expect to be subtracted from their input.
CHANNEL_MEANS = np.array([103.939, 116.779, 123.68])


class Placement(NamedTuple):
    """An image's scaled size and the padding or crop offsets that centre it on the canvas."""

    width: int
    height: int
    left: int
    top: int


def fit_placement(width: int, height: int, size: int = CANVAS_SIZE) -> Placement:
    """Return the placement that fits the whole image on the canvas without upscaling. Margins are padded."""
    long_side = max(width, height, size)
    width = max(1, width * size // long_side)
    height = max(1, height * size // long_side)
    return Placement(width, height, (size - width) // 2, (size - height) // 2)


def fill_placement(width: int, height: int, size: int = CANVAS_SIZE) -> Placement:
    """Return the placement that scales the shorter side to the canvas size. Margins are cropped."""
    short_side = min(width, height)
    width = width * size // short_side
    height = height * size // short_side
    return Placement(width, height, (width - size) // 2, (height - size) // 2)


def _area_resample_rows(
    pixels: np.ndarray, scaled_height: int, offset: int, n_rows: int
) -> np.ndarray:
    """Resample the image to ``scaled_height`` by area averaging, returning ``n_rows`` rows starting at ``offset``."""
    if scaled_height == len(pixels):
        return pixels[offset : offset + n_rows]
    ratio = len(pixels) / scaled_height
    starts = (offset + np.arange(n_rows)) * ratio
    resampled = np.zeros((n_rows, *pixels.shape[1:]), np.float32)
    for step in range(int(np.ceil(ratio)) + 1):
        source_rows = np.floor(starts) + step
        weights = (
            np.maximum(
                np.minimum(source_rows + 1, starts + ratio)
                - np.maximum(source_rows, starts),
                0,
            )
            / ratio
        )
        resampled += (
            pixels.take(source_rows.astype(int), axis=0, mode="clip")
            * weights.astype(np.float32)[:, None, None]
        )
    return resampled


def _area_resample(
    pixels: np.ndarray, placement: Placement, width: int, height: int
) -> np.ndarray:
    rows = _area_resample_rows(pixels, placement.height, placement.top, height)
    columns = _area_resample_rows(
        np.ascontiguousarray(rows.swapaxes(0, 1)),
        placement.width,
        placement.left,
        width,
    )
    return (
        columns if columns.dtype == np.uint8 else np.rint(columns).astype(np.uint8)
    ).swapaxes(0, 1)


def downscale(
    pixels: np.ndarray, placement: Placement, smooth: bool = True
) -> np.ndarray:
    """Resize to the placement, using area averaging if ``smooth`` is set and nearest-neighbour sampling otherwise."""
    if smooth:
        return _area_resample(
            pixels, placement._replace(left=0, top=0), placement.width, placement.height
        )
    for axis, scaled_size in enumerate((placement.height, placement.width)):
        pixels = pixels.take(
            (2 * np.arange(scaled_size) + 1) * pixels.shape[axis] // (2 * scaled_size),
            axis=axis,
        )
    return pixels


def pad(
    pixels: np.ndarray, placement: Placement, size: int = CANVAS_SIZE
) -> np.ndarray:
    """Pad a downscaled image to the canvas size with black pixels."""
    canvas = np.zeros((size, size, 3), np.uint8)
    canvas[placement.top :, placement.left :][
        : placement.height, : placement.width
    ] = pixels
    return canvas


def crop(
    pixels: np.ndarray, placement: Placement, size: int = CANVAS_SIZE
) -> np.ndarray:
    """Return a square centre crop of the scaled image. Only the crop is computed, regardless of aspect ratio."""
    return _area_resample(pixels, placement, size, size)


def to_tensor(pixels: np.ndarray, channels_first: bool = True) -> np.ndarray:
    """Convert pixels to a mean-centred tensor, in CHW layout if ``channels_first`` is set and HWC otherwise."""
    if channels_first:
        return (
            np.ascontiguousarray(pixels.transpose(2, 0, 1))
            - CHANNEL_MEANS[:, None, None]
        )
    return pixels - CHANNEL_MEANS


def from_tensor(tensor: np.ndarray, channels_first: bool = True) -> np.ndarray:
    """Convert a tensor back to pixels. Inverse of :func:`to_tensor`."""
    return np.rint(
        (tensor.transpose(1, 2, 0) if channels_first else tensor) + CHANNEL_MEANS
    ).astype(np.uint8)
