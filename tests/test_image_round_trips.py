"""Round-trip tests that compare the stored output of image jobs with their input."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from photolocus.operators.images import images_to_tensors, restore_pixels
from photolocus.plans import images
from photolocus.sources.feature_files import read_feature_files, write_feature_files
from photolocus.sources.images import write_images
from photolocus.sources.sequence_files import read_sequence_files
from photolocus.sources.tables import Workspace
from tests.png_files import read_png, write_png
from tests.support import read_table, to_sorted_tuples, read_output_records


@pytest.mark.parametrize("channels_first", [True, False])
def test_red_and_blue_pixels_round_trip(spark, channels_first):
    png_bytes = write_png(np.array([[[255, 0, 0], [0, 0, 255]]], np.uint8))
    tensors_df = images_to_tensors(
        spark.createDataFrame([(1, png_bytes)], "image_id long, image_bytes binary"),
        channels_first,
    )
    row = restore_pixels(tensors_df.select("shape", "tensor"), channels_first).first()
    assert (row.height, row.width, list(row.pixels)) == (1, 2, [0, 0, 255, 255, 0, 0])
    assert row.first_pixel == pytest.approx([-103.939, -116.779, 131.32])


def test_stored_tensors_restore_original_pixels(result_of, data_dir):
    image_bytes_by_id = {
        row["image_id"]: row["image_bytes"]
        for row in read_table(data_dir, "photo_images").to_pylist()
    }
    restored = result_of(images.restore_images_from_tensors)
    assert to_sorted_tuples(restored.select(["image_id"])) == to_sorted_tuples(
        result_of(images.image_tensors).select(["image_id"])
    )
    for row in restored.to_pylist():
        pixels = read_png(image_bytes_by_id[row["image_id"]]).astype(np.uint8)
        centred = pixels - [103.939, 116.779, 123.68]
        assert (row["height"], row["width"], row["first_pixel"]) == (
            *pixels.shape[:2],
            centred[0, 0].tolist(),
        )
        assert row["mean_square"] == pytest.approx((centred**2).mean(), rel=1e-12)
        assert row["restored_sha256"] == hashlib.sha256(pixels.tobytes()).hexdigest()


def test_feature_files_preserve_special_characters_in_class_names(spark, tmp_path):
    class_names = ["tabby, tabby cat", "a:b\r\n", "%2C", ""]
    schema = "photo_id long, features array<double>, scores array<double>, top_names array<string>"
    rows = [
        (7, [1234567.0], [0.5], class_names, [0.4, 0.3, 0.2, 0.1]),
        (8, [], [], [], []),
    ]
    write_feature_files(
        spark.createDataFrame(rows, f"{schema}, top_scores array<double>"),
        str(tmp_path),
    )
    assert to_sorted_tuples(read_feature_files(spark, str(tmp_path))) == [
        ("7", "features", [], [1234570.0]),
        ("7", "labels", class_names, [0.4, 0.3, 0.2, 0.1]),
        ("7", "scores", [], [0.5]),
        *[("8", name, [], []) for name in ("features", "labels", "scores")],
    ]


def test_export_from_stored_images_matches_direct_extraction(
    spark, result_of, data_dir, tmp_path
):
    workspace = Workspace(spark, data_dir)
    paths = [f"{tmp_path}/even", f"{tmp_path}/odd"]
    output_dir = tmp_path / "out"
    images_df = workspace.table("photo_images").filter("image_bytes IS NOT NULL")
    network = images.load_network(workspace)
    for remainder, path in enumerate(paths):
        write_images(images_df.filter(f"pmod(image_id, 2) = {remainder}"), path)
    images.rescale_and_export(spark, paths[:1], str(output_dir), network)
    exported_rows = to_sorted_tuples(
        images.rescale_and_export(spark, paths, str(output_dir), network)
    )

    direct_rows = result_of(images.extract_image_features).to_pylist()
    for name, column in [("features", "features"), ("labels", "top_scores")]:
        expected = sorted(
            (str(row["photo_id"]), [float(f"{value:.5e}") for value in row[column]])
            for row in direct_rows
        )
        n_values = len(direct_rows[0][column])
        assert (
            sorted(
                (key, values[:n_values])
                for key, output, _, values in exported_rows
                if output == name
            )
            == expected
        )
    assert (
        len(exported_rows)
        == 3 * len(direct_rows)
        == 3 * read_sequence_files(spark, [f"{output_dir}/pictures"]).count()
    )
    n_failed = images_df.count() - len(direct_rows)
    assert read_output_records(output_dir / "counts") == [
        {"n_succeeded": str(len(direct_rows)), "n_failed": str(n_failed)}
    ]


@pytest.mark.parametrize(
    "job",
    [
        images.channels_last_tensors,
        images.image_tensors,
        images.restore_images_from_tensors,
    ],
)
def test_tensor_column_has_no_row_group_min_max_statistics(spark, tmp_path, job):
    encoded_images = [
        write_png(np.full((2, 2, 3), shade, np.uint8)) for shade in range(40)
    ]
    images_table = pa.table(
        {"image_id": range(40), "photo_id": range(40), "image_bytes": encoded_images}
    )
    pq.write_table(images_table, tmp_path / "photo_images.parquet")
    assert job(spark, str(tmp_path), str(tmp_path)).count() == 40
    footers = [
        pq.read_metadata(part_file)
        for part_file in (tmp_path / job.__name__).rglob("part-*.parquet")
    ]
    chunks = [
        column
        for footer in footers
        for row_group in footer.to_dict()["row_groups"]
        for column in row_group["columns"]
    ]
    tensor_stats = [
        chunk["statistics"] for chunk in chunks if chunk["path_in_schema"] == "tensor"
    ]
    assert len(tensor_stats) >= 5 and not any(
        stats and stats["has_min_max"] for stats in tensor_stats
    )


def test_restore_pixels_avoids_python_udf_input_buffering(spark, capsys):
    rows = [
        (shade, write_png(np.full((1, 1, 3), shade, np.uint8))) for shade in range(5)
    ]
    tensors_df = images_to_tensors(
        spark.createDataFrame(rows, "image_id long, image_bytes binary")
    )
    restored_df = restore_pixels(tensors_df.select("image_id", "shape", "tensor"))
    assert to_sorted_tuples(restored_df.select("image_id", "pixels")) == [
        (shade, bytes([shade] * 3)) for shade in range(5)
    ]
    restored_df.explain()
    assert "EvalPython" not in capsys.readouterr().out
