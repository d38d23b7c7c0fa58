"""A slow, byte-by-byte reference PNG encoder and decoder, implemented directly from the specification."""

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}
INTERLACE_PATTERN = [
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
]


def encode_chunk(chunk_type: bytes, data: bytes = b"") -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def _predict_byte(
    filter_type: int, line: bytes, prev_line: bytes, index: int, pixel_bytes: int
) -> int:
    left, upper_left = (
        (line[index - pixel_bytes], prev_line[index - pixel_bytes])
        if index >= pixel_bytes
        else (0, 0)
    )
    up = prev_line[index]
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda value: abs(left + up - upper_left - value),
        )
    return (0, left, up, (left + up) // 2)[filter_type]


def _apply_filters(
    rows: list[np.ndarray], depth: int, filters: tuple[int, ...]
) -> bytes:
    data, prev_line = b"", None
    for y, row in enumerate(rows):
        bits = "".join(f"{value:0{depth}b}" for value in row.ravel())
        line = bytes(
            int(bits[start : start + 8].ljust(8, "0"), 2)
            for start in range(0, len(bits), 8)
        )
        filter_type, pixel_bytes, prev_line = (
            filters[y % len(filters)],
            max(1, row.shape[1] * depth // 8),
            prev_line or bytes(len(line)),
        )
        data += bytes(
            [
                filter_type,
                *[
                    (
                        value
                        - _predict_byte(filter_type, line, prev_line, i, pixel_bytes)
                    )
                    % 256
                    for i, value in enumerate(line)
                ],
            ]
        )
        prev_line = line
    return data


def write_png(
    samples: np.ndarray,
    filters=(0,),
    depth=8,
    interlaced=False,
    palette: np.ndarray | None = None,
) -> bytes:
    """Encode a ``(height, width, channels)`` array as a PNG, splitting the pixel data across two IDAT chunks."""
    height, width, n_channels = samples.shape
    passes = [list(samples)]
    if interlaced:
        pattern = np.array(
            [
                [int(INTERLACE_PATTERN[y % 8][x % 8]) for x in range(width)]
                for y in range(height)
            ]
        )
        passes = [
            [samples[y, pattern[y] == n] for y in range(height) if n in pattern[y]]
            for n in range(1, 8)
        ]
    data = zlib.compress(
        b"".join(_apply_filters(rows, depth, filters) for rows in passes)
    )
    colour_type = COLOUR_TYPES[n_channels] if palette is None else 3
    header = encode_chunk(
        b"IHDR",
        struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced),
    )
    palette_chunk = b"" if palette is None else encode_chunk(b"PLTE", palette.tobytes())
    return (
        SIGNATURE
        + header
        + palette_chunk
        + encode_chunk(b"IDAT", data[:7])
        + encode_chunk(b"IDAT", data[7:])
        + encode_chunk(b"IEND")
    )


def read_png(data: bytes | None) -> np.ndarray | None:
    """Decode an 8-bit, non-interlaced, non-indexed PNG to BGR. Return None if the data is not a complete PNG."""
    if (
        not data
        or not data.startswith(SIGNATURE)
        or not data.endswith(encode_chunk(b"IEND"))
    ):
        return None
    width, height = struct.unpack(">II", data[16:24])
    offset, compressed = len(SIGNATURE), b""
    while offset < len(data):
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        compressed += (
            data[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += length + 12
    raw = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(height, -1)
    n_channels = (raw.shape[1] - 1) // width
    lines = [bytes(width * n_channels)]
    for filter_type, *values in raw.tolist():
        line = bytearray()
        for index, value in enumerate(values):
            line.append(
                (value + _predict_byte(filter_type, line, lines[-1], index, n_channels))
                % 256
            )
        lines.append(line)
    samples = np.frombuffer(b"".join(lines[1:]), np.uint8).reshape(
        height, width, n_channels
    )
    return samples[:, :, [2, 1, 0] if n_channels >= 3 else [0, 0, 0]]
