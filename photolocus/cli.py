"""Command-line interface. See ``python -m photolocus --help``."""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from photolocus.catalog import JOBS, writes_outputs
from photolocus.kernels.png import decode_png
from photolocus.operators.images import decode_with_pillow
from photolocus.operators.merging import union_tables
from photolocus.operators.tag_index import TagIndex
from photolocus.plans import end_to_end, images, ingest, placing, scoring, stored_models
from photolocus.session import build_session
from photolocus.sources.csv_files import write_csv
from photolocus.sources.csv_records import field_types, parse_records, read_csv_blocks
from photolocus.sources.images import INPUT_FORMATS, OUTPUT_FORMATS
from photolocus.sources.models import load_onnx_network, read_model_file
from photolocus.sources.stages import StageStore
from photolocus.sources.tables import SCHEMAS, Workspace
from photolocus.sources.text_files import read_text_lines

# Tables with binary or vector columns, which CSV cannot represent.
_BINARY_TABLES = {
    "metadata_files",
    "photo_images",
    "net_filters",
    "net_classes",
    "embeddings",
}


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job on a directory of tables."""
    job = JOBS[options.job]
    result_df = (
        job(spark, options.data, options.output)
        if writes_outputs(job)
        else job(spark, options.data)
    )
    if options.output is None:
        return result_df
    path = f"{options.output}/{options.job}/result"
    result_df.write.parquet(path, "overwrite")
    return spark.read.parquet(path)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV shards into a new input table, quarantine malformed records, and count accepted and rejected rows.

    Columns must be in schema order. The first column is required, as is ``photo_id`` if the table has one.
    """
    column_types = field_types(SCHEMAS[options.table])
    blocks = read_csv_blocks(spark, options.shards, options.charset, options.header)
    accepted_df, rejected_df = parse_records(
        blocks, column_types, required=[next(iter(column_types)), "photo_id"]
    )
    accepted_df.select(*column_types).write.parquet(
        Workspace(spark, options.output).path(options.table)
    )
    write_csv(rejected_df, f"{options.output}/quarantine/{options.table}")
    return (
        union_tables(
            {"accepted": accepted_df.select(), "rejected": rejected_df.select()},
            "status",
        )
        .groupBy("status")
        .count()
    )


def _metadata(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load raw metadata CSV shards into one typed table and reconcile record counts per shard."""
    return ingest.load_metadata_shards(
        spark, options.shards, options.output, options.charset, options.header
    )


def _place(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Geolocate photos by their tags and score the predictions, independently for each test set."""
    workspace = Workspace(spark, options.data)
    train_df = workspace.located_rows("photo_tags")
    test_df = workspace.table("test_photos")
    return placing.place_test_sets(train_df, test_df, options.output, options.test_sets)


def _index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build a tag index from the training photos, for geolocating other photos later."""
    return TagIndex.build(
        Workspace(spark, options.data).table("train_photos"), options.output
    ).documents


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update a saved tag index with incoming metadata and coordinates."""
    workspace = Workspace(spark, options.data)
    index = stored_models.refresh_index(
        options.index,
        workspace.table("photo_coords"),
        workspace.table("photo_metadata"),
    )
    return index.documents


def _locate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Geolocate photos using a saved tag index."""
    photos_df = stored_models.get_latest_records(spark.read.parquet(*options.photos))
    return stored_models.place_from_index(options.index, photos_df, options.output)


def _svd(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit and save an SVD model of the training photos' tags."""
    return stored_models.fit_and_save_svd(
        Workspace(spark, options.data), options.output, options.components
    ).svd.components()


def _project(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Project photo tags to dense vectors using a saved SVD model."""
    photos_df = stored_models.get_latest_records(spark.read.parquet(*options.photos))
    return stored_models.project_from_model(options.model, photos_df, options.output)


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the clean training table from raw files; given ground truth, also geolocate and score its photos."""
    stage_store = StageStore(spark, options.output)
    stage_store.claim(options.metadata + options.coordinates + options.truth)
    metadata_blocks = read_csv_blocks(
        spark, options.metadata, options.charset, options.header
    )
    coordinate_lines = read_text_lines(spark, options.coordinates, "training")
    if not options.truth:
        return end_to_end.prepare_raw_files(
            metadata_blocks, coordinate_lines, stage_store
        )
    coordinate_lines = coordinate_lines.union(
        read_text_lines(spark, options.truth, "truth")
    )
    return end_to_end.evaluate_raw_files(metadata_blocks, coordinate_lines, stage_store)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score run files against ground-truth files."""
    return scoring.score_files(
        spark, options.runs, options.truth, options.output, options.estimates
    )


def _resize(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Resize a collection of images to 224×224."""
    return images.resize_collection(
        spark,
        options.input,
        options.output,
        options.format,
        options.to,
        options.fill,
        options.decoder,
    )


def _classify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Classify a collection of images with a neural network."""
    if options.onnx:
        model_path, names_path = options.onnx
        class_names = Path(names_path).read_text(encoding="utf-8").splitlines()
        network = load_onnx_network(
            spark, read_model_file(spark, model_path), class_names
        )
    else:
        network = images.load_network(Workspace(spark, options.tables))
    if options.pictures:
        return images.rescale_and_export(
            spark,
            options.input,
            options.output,
            network,
            options.format,
            options.decoder,
        )
    classify = images.export_collection if options.text else images.classify_collection
    return classify(
        spark,
        options.input,
        options.output,
        network,
        options.format,
        options.rescale,
        options.decoder,
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export text records from SequenceFiles as plain text lines."""
    return images.export_records(spark, options.folders, options.output)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="photolocus", description="Work out where photos were taken."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    def add_command(
        name: str, action: Callable, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        subparser.add_argument(
            "--output", required=needs_output, help="the folder to write below"
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run, needs_output=False)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'photolocus list'"
    )
    run.add_argument("--data", required=True, help="the folder of input tables")

    place = add_command("place", _place)
    place.add_argument("test_sets", type=int, nargs="*", help="all, if none is named")
    index = add_command("index", _index)
    svd = add_command("svd", _svd)
    svd.add_argument("--components", type=int, default=placing.SVD_COMPONENTS)
    refresh = subparsers.add_parser(
        "refresh",
        help=_get_docstring_summary(_refresh),
        description=_get_docstring_summary(_refresh),
    )
    refresh.add_argument("index", help="the folder that 'photolocus index' wrote")
    refresh.set_defaults(action=_refresh)
    for table_command in (place, index, svd, refresh):
        table_command.add_argument(
            "--data", required=True, help="the folder of input tables"
        )

    locate = add_command("locate", _locate)
    project = add_command("project", _project)
    locate.add_argument(
        "--index", required=True, help="the folder that 'photolocus index' wrote"
    )
    project.add_argument(
        "--model", required=True, help="the folder that 'photolocus svd' wrote"
    )
    for photo_command in (locate, project):
        photo_command.add_argument(
            "photos",
            nargs="+",
            help="Parquet files or folders with photo_id and photo_tags",
        )

    load = add_command("load", _load)
    metadata = add_command("metadata", _metadata)
    prepare = add_command("prepare", _prepare)
    for csv_command in (load, metadata, prepare):
        csv_command.add_argument(
            "--charset", default="UTF-8", help="of the CSV files, such as ISO-8859-1"
        )
        csv_command.add_argument(
            "--header", action=argparse.BooleanOptionalAction, default=True
        )
    load.add_argument(
        "table", choices=[name for name in SCHEMAS if name not in _BINARY_TABLES]
    )
    for shard_command in (load, metadata):
        shard_command.add_argument(
            "shards", nargs="+", help="CSV files or folders of them"
        )
    prepare.add_argument(
        "--metadata", nargs="+", required=True, help="folders of metadata CSV files"
    )
    prepare.add_argument(
        "--coordinates", nargs="+", required=True, help="training coordinate files"
    )
    prepare.add_argument(
        "--truth", nargs="+", default=[], help="ground-truth coordinate files"
    )

    score = add_command("score", _score)
    score.add_argument(
        "--runs", nargs="+", required=True, help="files of id;latitude;longitude lines"
    )
    score.add_argument(
        "--truth",
        nargs="+",
        required=True,
        help="files of 'id latitude longitude' lines",
    )
    score.add_argument(
        "--estimates",
        action="store_true",
        help="also write pairs of estimated and true error",
    )

    resize = add_command("resize", _resize)
    classify = add_command("classify", _classify)
    for image_command in (resize, classify):
        image_command.add_argument(
            "input", nargs="+", help="the paths of the image collection"
        )
        image_command.add_argument("--format", choices=INPUT_FORMATS, default="parquet")
        image_command.add_argument(
            "--pillow",
            dest="decoder",
            action="store_const",
            const=decode_with_pillow,
            default=decode_png,
            help="decode with Pillow, as stored JPEG bytes need",
        )
    resize.add_argument(
        "--to", choices=OUTPUT_FORMATS, default="sequence", help="the format to write"
    )
    resize.add_argument("--fill", action="store_true", help="crop instead of padding")
    classify.add_argument(
        "--rescale", action=argparse.BooleanOptionalAction, default=True
    )
    classify.add_argument(
        "--text",
        action="store_true",
        help="write features, scores and labels as lines of text",
    )
    classify.add_argument(
        "--pictures",
        action="store_true",
        help="store the rescaled pictures, then go on as --text",
    )
    network_group = classify.add_mutually_exclusive_group(required=True)
    network_group.add_argument(
        "--tables", help="a folder with the tables net_filters and net_classes"
    )
    network_group.add_argument(
        "--onnx",
        nargs=2,
        metavar=("MODEL", "NAMES"),
        help="a model and a file of its class names",
    )

    add_command("export", _export).add_argument(
        "folders", nargs="+", help="folders of SequenceFiles"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:32}{_get_docstring_summary(job)}" for name, job in JOBS.items()
            )
        )
    else:
        options.action(build_session(), options).show(truncate=40)
