"""CLI tests using small synthetic input files."""

import pytest

from photolocus.catalog import JOBS
from photolocus.cli import main
from photolocus.plans.scoring import score_files
from photolocus.sources.tables import Workspace
from tests.support import (
    read_table,
    to_sorted_tuples,
    read_output_lines,
    read_output_records,
)


def write(path, *lines: str, encoding: str = "utf-8") -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode(encoding))
    return str(path)


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["score", "--runs", "a", "--output", "b"],
        ["run", "no_such_job", "--data", "a"],
    ],
)
def test_rejects_missing_or_unknown_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_scoring_requires_ground_truth(spark):
    with pytest.raises(ValueError, match="ground-truth"):
        score_files(spark, ["run.txt"], [], "report")


def test_run_writes_job_result(spark, data_dir, tmp_path):
    main(["run", "bounding_box", "--data", data_dir, "--output", str(tmp_path)])
    result_df = spark.read.parquet(str(tmp_path / "bounding_box" / "result"))
    assert to_sorted_tuples(result_df) == [
        ("latitude", -90, 90, 0, 180),
        ("longitude", -180, 180, 0, 360),
    ]


def test_load_ingests_csv_shards_and_quarantines_malformed_records(spark, tmp_path):
    malformed = [",2.0,3.0", "3,2.0", "4,2.0,3.0,4.0", "5,north,3.0", "x,2.0,3.0"]
    shards = [
        write(
            tmp_path / f"{i}.csv", "id,lat,lon", f"{i},1.5,-2", *malformed[i - 1 :: 2]
        )
        for i in (1, 2)
    ]
    main(["load", "map_centroids", *shards, "--output", str(tmp_path / "tables")])
    assert to_sorted_tuples(
        Workspace(spark, str(tmp_path / "tables")).table("map_centroids")
    ) == [(1, 1.5, -2), (2, 1.5, -2)]
    assert (
        sorted(
            row["record"]
            for row in read_output_records(tmp_path / "tables" / "quarantine")
        )
        == malformed
    )


def test_scores_include_empty_run_file(spark, tmp_path):
    run_paths = [
        write(tmp_path / "an empty+one.txt"),
        write(tmp_path / "full.txt", "1;0;0"),
    ]
    scores = score_files(
        spark,
        run_paths,
        [write(tmp_path / "truth.txt", "1 0 0")],
        str(tmp_path / "out"),
    )
    assert to_sorted_tuples(
        scores.groupBy("file_name", "n_submitted", "n_truth", "median_km").count()
    ) == [
        ("an empty+one.txt", 0, 1, None, 6),
        ("full.txt", 1, 1, 0, 6),
    ]
    headers = {
        part.read_text().split("\n")[0]
        for part in (tmp_path / "out" / "details").rglob("part-*")
    }
    assert headers == {
        "photoID estimatedLat estimatedLng groundTruthLat groundTruthLng errorInKM"
    }


def test_score_writes_summary_details_and_estimates(spark, tmp_path):
    run_path = write(
        tmp_path / "run.txt",
        "1;9;9",
        "1;0;0;0.5",
        "2;0;0.05",
        "3;0;-179.5;100",
        "4;0;180;-1",
        "9;1;1",
    )
    truth_path = write(
        tmp_path / "truth.txt",
        "photoID lat lon",
        "1 0 0",
        "2 0 0",
        "3\t0\t179.5",
        "4 0 0",
        "5 10 10",
    )
    main(
        [
            "score",
            "--runs",
            run_path,
            "--truth",
            truth_path,
            "--output",
            str(tmp_path / "out"),
            "--estimates",
        ]
    )

    summary = sorted(
        read_output_records(tmp_path / "out" / "summary" / "file_name=run.txt"),
        key=lambda row: int(row["radius_km"]),
    )
    assert [int(row["n_within"]) for row in summary] == [1, 2, 2, 3, 3, 3]
    assert (
        summary[0].items()
        >= {
            "n_matched": "4",
            "n_submitted": "5",
            "n_truth": "5",
            "pct_within": "25.0",
        }.items()
    )
    assert float(summary[0]["median_km"]) == pytest.approx(58.377336)
    errors = {
        row["photoID"]: float(row["errorInKM"])
        for row in read_output_records(tmp_path / "out" / "details", " ")
    }
    assert errors == pytest.approx(
        {"1": 0, "2": 5.559746, "3": 111.194927, "4": 20015.086796}
    )
    error_pairs = [
        float(value)
        for line in sorted(read_output_lines(tmp_path / "out" / "estimates"))
        for value in line.split()
    ]
    assert error_pairs == pytest.approx([0.5, 0, 100, 111.194927])


def test_prepare_builds_clean_photos_from_raw_files(spark, tmp_path):
    write(
        tmp_path / "raw" / "1.csv",
        "1,16,u,l,Café Summer,d,0,0,0",
        "2,16,u,l,caf summer!,d,0,0,0",
        encoding="latin-1",
    )
    coords_path = write(tmp_path / "points.txt", "1 1.001 2", "2 1.002 2")
    options = [
        "--metadata",
        str(tmp_path / "raw"),
        "--charset",
        "latin-1",
        "--no-header",
        "--coordinates",
        coords_path,
    ]
    main(["prepare", *options, "--output", str(tmp_path / "out")])
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out" / "clean_photos"))
    ) == [(1, 1.0, 2.0, "u", "l", "caf suer", "d")]


def test_resizes_classifies_and_exports_images(spark, data_dir, tmp_path):
    resized_dir, classified_dir, exported_dir = (
        tmp_path / name for name in ("resized", "classified", "exported")
    )
    main(
        [
            "resize",
            f"{data_dir}/photo_images.parquet",
            "--fill",
            "--output",
            str(resized_dir),
        ]
    )
    options = [
        "--format",
        "sequence",
        "--no-rescale",
        "--tables",
        data_dir,
        "--output",
        str(classified_dir),
    ]
    main(["classify", str(resized_dir / "pictures"), *options])
    main(["export", str(classified_dir / "features"), "--output", str(exported_dir)])
    (counts,) = read_output_records(resized_dir / "counts")
    assert sum(map(int, counts.values())) == len(read_table(data_dir, "photo_images"))
    assert len(read_output_lines(exported_dir)) == 3 * int(counts["n_succeeded"])
    main(
        [
            "classify",
            str(resized_dir / "pictures"),
            *options[:-1],
            str(tmp_path / "text"),
            "--text",
        ]
    )
    for name in ("features", "scores", "labels"):
        assert len(read_output_lines(tmp_path / "text" / name)) == int(
            counts["n_succeeded"]
        )
