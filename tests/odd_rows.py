"""Edge-case rows appended to the input tables. All rows, including the malformed ones, are synthetic."""

from datetime import datetime

import numpy as np

from tests.png_files import write_png

NAN, INF = float("nan"), float("inf")
FIRST_ID = 9 * 10**14

TAGS = [
    None,
    "",
    " \t\u00a0\u3000",
    "nan null NULL",
    "\r\nharbour\rlights\n",
    'say "cheese", back\\slash',
    "Harbour2009 harbour HARBOUR",
    "ΟΔΟΣ İzmir Straße ８８ x² naïve nai\u0308ve 🙂🙂",
    "geo:lat=50.9 geo:lon=-1.4 iso=200 camera:make=canon",
    "geolon= +7 geolat=\t-91 geolat=3",
    "geo:lat=1e3 geo:lon=2",
    "rome10.0.0.1[[User:x]] pisa",
    "a http://x.example/p\u00a0b https://y.example",
    "madminm",
    "second 30sec harbour geolat51 sea sesecc",
    "harbour lights "
    + " ".join(f"word{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(600)),
]
POINTS = [
    (90.0, 10.0),
    (90.0, -170.0),
    (89.995, 100.0),
    (-90.0, 0.0),
    (10.0, 180.0),
    (10.0, -180.0),
    (10.001, -179.999),
    (-0.0, -0.0),
    (0.0, 0.0),
    (-0.004, 0.125),
    (1.015, 1.005),
    (45.0, -45.0),
    (90.000001, 0.0),
]
INVALID_POINTS = [
    (None, None),
    (None, 3.0),
    (NAN, 3.0),
    (3.0, NAN),
    (INF, 0.0),
    (0.0, 180.001),
]


def _make_photo(index: int, point: tuple, tags: str | None) -> dict:
    return {
        "photo_id": FIRST_ID + index,
        "latitude": point[0],
        "longitude": point[1],
        "accuracy": 16,
        "user_id": ["odd", "odd", "ODD", "", None][index % 5],
        "photo_link": "http://photos.example/odd.jpg",
        "photo_tags": tags,
        "date_taken": "0000-00-00 00:00:00",
        "date_uploaded": (
            None if index % 7 == 0 else datetime(2010, 12, 31, 23, 59, 59, 999_999)
        ),
        "view_count": 0,
        "license_id": 0,
        "shard": 10,
        "test_set": 1 + index % 5,
        "record_no": FIRST_ID + index,
    }


def _make_photos(start_index: int, count: int, points: list[tuple]) -> list[dict]:
    return [
        _make_photo(start_index + i, points[i % len(points)], TAGS[i % len(TAGS)])
        for i in range(count)
    ]


def _rows(column_names: str, *rows: tuple) -> list[dict]:
    """Build row dicts from tuples, generating a sequential ID for the first column."""
    return [
        dict(zip(column_names.split(), (FIRST_ID + i, *row), strict=True))
        for i, row in enumerate(rows)
    ]


def _random_pixels(height: int, width: int, n_channels: int) -> np.ndarray:
    return np.random.default_rng(height).integers(256, size=(height, width, n_channels))


_TRAIN = _make_photos(0, 57, POINTS + INVALID_POINTS)
_TEST = _make_photos(100, 20, POINTS)
_REDELIVERED = [
    {
        **photo,
        "record_no": photo["record_no"] + 1000,
        "photo_tags": None,
        "latitude": None,
    }
    for photo in _TRAIN[:3]
]
_DELIVERY = _TRAIN[:20] + _TRAIN[:2] + _REDELIVERED
_PNG_BYTES = write_png(_random_pixels(9, 7, 3), filters=(4, 3, 2, 1, 0))

_CSV_RECORDS = (
    '71,1,u,l,"two\r\nlines, ""quoted"" \\",d,0,+5,-0\r\n'
    "\r\n"
    '72,,,"", nan ,,,,\n'
    "72,1,u,l,café harbour,d,-1,007,1\n"
    ",1,u,l,no id,d,1,1,1\n"
    "73,2147483648,u,l,too accurate,d,1,1,1\n"
    "74,1,u,l,too late,d,99999999999999999,1,1\n"
    "75, 1,u,l,spaced number,d,1,1,1\n"
    "76,1.0,u,l,decimal,d,1,1,1\n"
    "77,1,u,l,too few,d,1,1\n"
    "78,1,u,l,too many,d,1,1,1,\n"
    " \n"
    "#79,1,u,l,not a comment,d,1,1,1\n"
    "80,1,u,l,no line end,d,1,1,1"
)

EDGE_CASE_ROWS = {
    "train_photos": _TRAIN + _TRAIN[::4],
    "test_photos": _TEST,
    "photo_metadata": _DELIVERY + _TEST[:2] * 2,
    "photo_coords": [{**photo, "test_set": 0} for photo in _DELIVERY] + _TEST[:4],
    "run_predictions": _rows(
        "line_id run_name photo_id lt_predicted lng_predicted est_error",
        ("antipodes", FIRST_ID + 108, 9.0, 9.0, 1.0),
        ("antipodes", FIRST_ID + 108, 0.0, 180.0, 5.0),
        ("antipodes", FIRST_ID + 108, NAN, 0.0, 1.0),
        ("antipodes", FIRST_ID + 104, 10.0, -180.0, 5.0),
        ("antipodes", FIRST_ID + 100, -90.0, 0.0, INF),
        ("antipodes", FIRST_ID + 101, 90.0, 0.0, NAN),
        ("never valid", FIRST_ID + 100, None, 0.0, 1.0),
    ),
    "metadata_files": _rows(
        "file_id file_name charset_name has_header file_bytes",
        ("odd/utf8.csv", "UTF-8", False, _CSV_RECORDS.encode()),
        (
            "odd/latin.csv",
            "ISO-8859-1",
            True,
            f"\nheader\n{_CSV_RECORDS}\n".encode("latin-1"),
        ),
        ("odd/mislabelled.csv", "UTF-8", False, _CSV_RECORDS.encode("latin-1")),
        ("odd/empty.csv", "UTF-8", True, b""),
        ("odd/leftover.csv.tmp", "UTF-8", False, _CSV_RECORDS.encode()),
    ),
    "text_lines": _rows(
        "line_id file_name file_kind line_text",
        *[
            ("odd training.txt", "training", line)
            for line in ("072\t1 2\r", "72 1.001 2", "72 5 6", "71 1e1 -0 x", "80 1. 2")
        ],
        *[
            ("odd truth.txt", "truth", line)
            for line in (
                "photoID",
                "72 1 2",
                "72 5 6",
                "99 90.1 0",
                "99 1e999 0",
                "1\u00a02 3",
            )
        ],
        *[
            ("odd run.txt", "run", line)
            for line in (
                "72;1;2;3",
                " 72 ;\t5;6\r;",
                "72;91;0",
                "photoID;a;b",
                ";;",
                "7\r1;0;0;-1",
            )
        ],
        ("useless run.txt", "run", " \r"),
    ),
    "photo_images": _rows(
        "image_id photo_id image_bytes",
        (FIRST_ID, _PNG_BYTES[:-1]),
        (FIRST_ID, _PNG_BYTES),
        (FIRST_ID + 1, _PNG_BYTES),
        (FIRST_ID + 100, _PNG_BYTES),
        (FIRST_ID + 101, write_png(_random_pixels(1, 700, 1))),
        (FIRST_ID + 102, write_png(_random_pixels(301, 2, 4), filters=(3,))),
        (FIRST_ID + 103, None),
        (FIRST_ID + 103, b""),
        (FIRST_ID + 103, b"<html>gone</html>"),
    ),
    "embeddings": _rows(
        "vec_id embedding",
        ([0.1015625, -0.0, 1e-30, 3e2] + [0.5] * 60,),
        ([0.25] * 64,),
        ([0.25] * 64,),
        ([0.25] * 64,),
        ([0.25] * 63,),
        ([NAN] + [0.0] * 63,),
        ([None] + [0.0] * 63,),
        ([],),
        (None,),
    ),
}
