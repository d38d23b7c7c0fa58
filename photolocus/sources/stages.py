"""Checkpoint the stages of long-running jobs so that a restart resumes after the last completed stage."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from photolocus.sources.folders import is_complete, mark_complete


@dataclass(frozen=True)
class StageStore:
    """Stage checkpoints for one job and one set of inputs."""

    spark: SparkSession
    folder: str

    def output(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Return the stage's path, calling ``write_fn`` if it is incomplete. ``write_fn`` must overwrite partial output."""
        path = f"{self.folder}/{name}"
        if not is_complete(self.spark, path):
            write_fn(path)
            mark_complete(self.spark, path)
        return path

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the stage from Parquet, calling ``build_fn`` only if it has no complete checkpoint."""
        return self.spark.read.parquet(
            self.output(name, lambda path: build_fn().write.parquet(path, "overwrite"))
        )

    def claim(self, input_paths: list[str]) -> None:
        """Record a fingerprint of the input files, and raise if the stages were built from different inputs."""
        files = self.spark.read.format("binaryFile").load(
            input_paths, recursiveFileLookup=True
        )
        fingerprint_df = files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime)) AS fingerprint"
        )
        if (
            self.table("inputs", lambda: fingerprint_df).first()
            != fingerprint_df.first()
        ):
            raise ValueError(
                f"The stages in {self.folder} were made from other inputs; choose a new output folder"
            )
