"""Tests that rows packed into batches to reduce shuffle cost reach their target partition intact."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from photolocus.operators import parcels
from tests.support import to_sorted_tuples


@pytest.mark.parametrize("most_packed", [0, 100], ids=["rows", "parcels"])
def test_each_partition_is_processed_once_with_all_its_rows(
    spark, monkeypatch, most_packed
):
    monkeypatch.setattr(parcels, "MAX_PACKED_PARTS", most_packed)
    input_df = spark.range(900, numPartitions=3).selectExpr(
        "id", "array_repeat(float(id), int(id % 4)) AS values"
    )

    def add_row_count(partition: pa.Table) -> list[pa.RecordBatch]:
        return partition.append_column(
            "n_rows", [[len(partition)] * len(partition)]
        ).to_batches()

    schema = StructType.fromDDL("id long, values array<float>, n_rows long")
    result_df = parcels.map_partitions_by_id(
        input_df, F.col("id") % 3, 5, add_row_count, schema
    )
    assert to_sorted_tuples(
        result_df.selectExpr("id", "size(values)", "array_max(values)", "n_rows")
    ) == [
        (row_id, row_id % 4, row_id if row_id % 4 else None, 300)
        for row_id in range(900)
    ]
