"""Tests for raw file ingestion and end-to-end workflows, using Python's CSV reader as the reference."""

import csv
import io
import random
import re
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from photolocus.operators import cleaning
from photolocus.plans import end_to_end, end_to_end_sql, scoring, scoring_sql
from tests.support import (
    assert_same_rows,
    read_table,
    run_duckdb_query,
    to_sorted_tuples,
)

# Bit width of each integer field.
INTEGER_BIT_WIDTHS = {
    "photo_id": 64,
    "accuracy": 32,
    "date_uploaded": 64,
    "view_count": 64,
    "license_id": 32,
}


def parse_record(column_names: list[str], fields: list[str]) -> dict | None:
    if len(fields) != len(column_names) or not fields[0]:
        return None
    record = {
        name: field or None for name, field in zip(column_names, fields, strict=True)
    }
    for name, bits in INTEGER_BIT_WIDTHS.items():
        if record[name] is not None:
            if not re.fullmatch("[+-]?[0-9]+", record[name]) or not -(
                2 ** (bits - 1)
            ) <= int(record[name]) < 2 ** (bits - 1):
                return None
            record[name] = int(record[name])
    if record["date_uploaded"] is not None:
        try:
            record["date_uploaded"] = datetime(1970, 1, 1) + timedelta(
                seconds=record["date_uploaded"]
            )
        except OverflowError:
            return None
    return record


@pytest.fixture(scope="module")
def records(data_dir) -> tuple[pa.Table, list[str]]:
    """Return the accepted records and the source file name of each rejected record."""
    schema = (
        read_table(data_dir, "photo_metadata")
        .drop_columns(["shard", "record_no"])
        .schema
    )
    accepted, rejected = [], []
    for file in read_table(data_dir, "metadata_files").to_pylist():
        if file["file_name"].endswith(".csv"):
            text = file["file_bytes"].decode(file["charset_name"], "replace")
            rows = [
                values for values in csv.reader(io.StringIO(text, newline="")) if values
            ]
            for values in rows[1:] if file["has_header"] else rows:
                if record := parse_record(schema.names, values):
                    accepted.append({"file_name": file["file_name"], **record})
                else:
                    rejected.append(file["file_name"])
    return (
        pa.Table.from_pylist(
            accepted, schema.insert(0, pa.field("file_name", pa.string()))
        ),
        rejected,
    )


def test_scores_from_text_files_match_reference_sql(spark, data_dir, tmp_path):
    files_by_kind = {"run": {}, "truth": {}, "training": {}}
    for line in read_table(data_dir, "text_lines").sort_by("line_id").to_pylist():
        files_by_kind[line["file_kind"]].setdefault(line["file_name"], []).append(
            f"{line['line_text']}\n"
        )
    for kind, lines_by_file in files_by_kind.items():
        for name, lines in lines_by_file.items():
            (tmp_path / kind / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / kind / name).write_bytes("".join(lines).encode())
    scores_df = scoring.score_files(
        spark, [f"{tmp_path}/run"], [f"{tmp_path}/truth"], f"{tmp_path}/out"
    )
    assert_same_rows(scores_df, run_duckdb_query(data_dir, scoring_sql.RUN_FILE_SCORES))
    assert len(list((tmp_path / "out" / "summary").glob("file_name=*"))) == len(
        files_by_kind["run"]
    )


def test_builds_accuracy_report_from_raw_files(
    result_of, outputs_of, data_dir, records
):
    expected = run_duckdb_query(
        data_dir, end_to_end_sql.RAW_FILE_ACCURACY, metadata_records=records[0]
    )
    assert_same_rows(result_of(end_to_end.raw_files_to_accuracy), expected)
    completed_stages = {
        marker.parent.name
        for marker in outputs_of(end_to_end.raw_files_to_accuracy).rglob("_SUCCESS")
    }
    assert completed_stages >= {
        "records",
        "lines",
        "clean_photos",
        "test_photos",
        "vocabulary",
        "predictions",
        "accuracy",
    }


def test_restart_reuses_completed_stages_and_overwrites_partial_output(
    spark, data_dir, records, tmp_path, monkeypatch
):
    def raise_interrupted(photos):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cleaning, "scrub_blacklisted", raise_interrupted)
        end_to_end.raw_files_to_clean_photos(spark, data_dir, str(tmp_path))
    output_dir = tmp_path / "raw_files_to_clean_photos"
    merged_files = set((output_dir / "merged").iterdir())
    (output_dir / "scrubbed").mkdir()
    (output_dir / "scrubbed" / "part-00000.parquet").write_bytes(b"PAR1")

    photos_df = end_to_end.raw_files_to_clean_photos(spark, data_dir, str(tmp_path))
    assert set((output_dir / "merged").iterdir()) == merged_files
    assert_same_rows(
        photos_df,
        run_duckdb_query(
            data_dir, end_to_end_sql.CLEAN_RAW_PHOTOS, metadata_records=records[0]
        ),
    )
