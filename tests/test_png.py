"""Tests for the PNG codec and pixel operations. These run without Spark."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from photolocus.kernels import pixels
from photolocus.kernels.png import UnknownImageFormatError, decode_png, encode_png
from tests.png_files import read_png, write_png

SIDE_LENGTHS = st.integers(1, 12)
FILTERS = st.lists(st.integers(0, 4), min_size=1, max_size=5)


def random_pixels(*shape: int, depth: int = 8) -> np.ndarray:
    return np.random.default_rng(shape).integers(2**depth, size=shape)


@settings(deadline=None, database=None)
@given(
    SIDE_LENGTHS,
    SIDE_LENGTHS,
    st.integers(1, 4),
    FILTERS,
    st.sampled_from([8, 16]),
    st.booleans(),
)
def test_decodes_all_colour_types_and_filters(
    height, width, n_channels, filters, depth, interlaced
):
    samples = random_pixels(height, width, n_channels, depth=depth)
    expected = samples[:, :, [2, 1, 0] if n_channels >= 3 else [0, 0, 0]] >> (depth - 8)
    assert np.array_equal(
        decode_png(write_png(samples, filters, depth, interlaced)), expected
    )


@settings(deadline=None, database=None)
@given(
    SIDE_LENGTHS, SIDE_LENGTHS, FILTERS, st.sampled_from([1, 2, 4, 8]), st.booleans()
)
def test_decodes_packed_greyscale_and_palette_images(
    height, width, filters, depth, interlaced
):
    samples = random_pixels(height, width, 1, depth=depth)
    palette = random_pixels(2**depth, 3).astype(np.uint8)
    assert (
        decode_png(write_png(samples, filters, depth, interlaced))
        == samples * 255 // (2**depth - 1)
    ).all()
    assert np.array_equal(
        decode_png(write_png(samples, filters, depth, interlaced, palette)),
        palette[samples[:, :, 0], ::-1],
    )


def test_encoded_images_can_be_read_by_another_decoder():
    image = random_pixels(5, 9, 3).astype(np.uint8)
    assert np.array_equal(read_png(encode_png(image)), image)


def test_rejects_truncated_or_corrupted_png():
    png_bytes = write_png(random_pixels(3, 3, 3))
    for offset in range(8, len(png_bytes)):
        for corrupted in (
            png_bytes[:offset],
            png_bytes[:offset]
            + bytes([png_bytes[offset] ^ 1])
            + png_bytes[offset + 1 :],
        ):
            with pytest.raises(ValueError):
                decode_png(corrupted)
    with pytest.raises(UnknownImageFormatError):
        decode_png(png_bytes[:7])


def test_downscale_uses_area_averaging():
    image = random_pixels(7, 10, 3).astype(np.uint8)
    placement = pixels.fit_placement(10, 7, size=4)
    expected = (
        image.repeat(2, axis=0)
        .repeat(4, axis=1)
        .reshape(2, 7, 4, 10, 3)
        .mean(axis=(1, 3))
    )
    assert placement == (4, 2, 0, 1)
    assert np.abs(pixels.downscale(image, placement) - expected).max() <= 0.501


def test_red_pixel_is_mean_centred_and_restored():
    red = np.array([[[0, 0, 255]]], np.uint8)
    for channels_first in (True, False):
        tensor = pixels.to_tensor(red, channels_first)
        assert tensor.ravel() == pytest.approx([-103.939, -116.779, 131.32])
        assert np.array_equal(
            pixels.from_tensor(tensor.astype(np.float32), channels_first), red
        )
