"""Minimal PNG encoder and decoder for executors that have no imaging library."""

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel by colour type: greyscale, RGB, palette, greyscale with alpha, RGBA.
SAMPLES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Passes for each interlace method, as (first row, first column, row step, column step).
INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}
NONE, SUB, UP, AVERAGE, PAETH = range(5)


class UnknownImageFormatError(ValueError):
    """Raised when the decoder does not recognise the image format."""


def decode_png(data: bytes) -> np.ndarray:
    """Decode a PNG to ``(height, width, 3)`` BGR bytes, ignoring alpha. Raises an error if the data is corrupt."""
    if not data.startswith(PNG_SIGNATURE):
        raise UnknownImageFormatError
    chunks = _read_chunks(data)
    width, height, bit_depth, colour_type, _, _, interlace = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if not width or not height:
        raise ValueError("the image has no pixels")
    n_samples = SAMPLES_PER_PIXEL[colour_type]
    decompressor = zlib.decompressobj()
    compressed = chunks[b"IDAT"]
    samples = np.empty((height, width, n_samples), np.uint8)
    for top, left, row_step, col_step in INTERLACE_PASSES[interlace]:
        subimage = samples[top::row_step, left::col_step]
        if subimage.size:
            scanline_bytes = 1 + (subimage[0].size * bit_depth + 7) // 8
            scanlines = np.frombuffer(
                decompressor.decompress(compressed, len(subimage) * scanline_bytes),
                np.uint8,
            )
            compressed = decompressor.unconsumed_tail
            rows = _unfilter(
                scanlines.reshape(len(subimage), scanline_bytes),
                max(1, n_samples * bit_depth // 8),
            )
            subimage[:] = _unpack_samples(rows, bit_depth)[
                :, : subimage[0].size
            ].reshape(subimage.shape)
    if colour_type == 3:
        samples = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
            samples[:, :, 0]
        ]
    elif bit_depth < 8:
        samples *= 255 // (2**bit_depth - 1)
    return (
        samples[:, :, 2::-1]
        if samples.shape[2] >= 3
        else samples[:, :, :1].repeat(3, axis=2)
    )


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode BGR pixels as a PNG, favouring speed over file size. Inverse of :func:`decode_png`."""
    height, width, _ = pixels.shape
    rows = pixels[:, :, ::-1].reshape(height, -1)
    scanlines = np.insert(np.diff(rows, axis=0, prepend=np.uint8(0)), 0, UP, axis=1)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    chunks = [
        b"IHDR" + header,
        b"IDAT" + zlib.compress(scanlines.tobytes(), 1),
        b"IEND",
    ]
    return PNG_SIGNATURE + b"".join(
        (len(body) - 4).to_bytes(4) + body + zlib.crc32(body).to_bytes(4)
        for body in chunks
    )


def _read_chunks(data: bytes) -> dict[bytes, bytearray]:
    chunks, start = {}, len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        chunk_type = data[start + 4 : start + 8]
        end = start + 8 + int.from_bytes(data[start : start + 4])
        if end + 4 > len(data):
            raise ValueError("the file is cut off")
        if chunk_type[:1].isupper() and int.from_bytes(
            data[end : end + 4]
        ) != zlib.crc32(data[start + 4 : end]):
            raise ValueError(f"chunk {chunk_type!r} is damaged")
        chunks.setdefault(chunk_type, bytearray()).extend(data[start + 8 : end])
        start = end + 4
    return chunks


def _unpack_samples(rows: np.ndarray, bit_depth: int) -> np.ndarray:
    if bit_depth >= 8:
        return rows[:, :: bit_depth // 8]
    shifts = np.arange(8 - bit_depth, -1, -bit_depth).astype(np.uint8)
    return ((rows[:, :, None] >> shifts) & (2**bit_depth - 1)).reshape(len(rows), -1)


def _unfilter(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    filters = scanlines[:, 0]
    rows = scanlines[:, 1:].reshape(len(scanlines), -1, bytes_per_pixel).copy()
    if filters.max() > PAETH:
        raise ValueError("unknown row filter")
    if filters.max() > UP:
        rows = _unfilter_diagonally(filters, rows)
    else:
        rows[filters == SUB] = rows[filters == SUB].cumsum(axis=1, dtype=np.uint8)
        for prev_row in np.flatnonzero(filters[1:] == UP):
            rows[prev_row + 1] += rows[prev_row]
    return rows.reshape(len(scanlines), -1)


def _unfilter_diagonally(filters: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Reverse the filters one anti-diagonal at a time, since a pixel depends only on those to its left and above."""
    height, width, bytes_per_pixel = rows.shape
    decoded = np.zeros((height + 1, width + 1, bytes_per_pixel), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, upper_left = neighbours = np.stack(
            [decoded[y + 1, x], decoded[y, x + 1], decoded[y, x]]
        )
        paeth = np.choose(
            np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
        )
        decoded[y + 1, x + 1] = (
            rows[y, x]
            + np.choose(filters[y, None], [0, left, up, (left + up) >> 1, paeth])
        ) & 255
    return decoded[1:, 1:].astype(np.uint8)
