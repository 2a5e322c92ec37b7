"""Tests for design matrices whose numeric features are packed into a binary column."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.models.design import FeatureTable
from riskloom.models.encoding import FeatureEncoder, Scaling
from riskloom.operators.batches import as_bytes, as_matrix


def collect_design_matrix(design):
    return design.layout.matrix(
        design.rows.orderBy("id").toArrow().combine_chunks().to_batches()[0]
    )


@pytest.mark.parametrize("left_out", [(), ("constant", "x", "odd")])
def test_packed_design_matrix_equals_unpacked(spark, left_out):
    df = spark.range(200).selectExpr(
        "id",
        "int(id % 2) AS y",
        "7 AS constant",
        "IF(id % 5 = 0, NULL, sqrt(id)) AS x",
        "string(id % 3) AS kind",
        "IF(id < 3, array(double('nan'), double('inf'), NULL)[id], id % 4) AS odd",
    )
    encoder = FeatureEncoder(
        FeatureTable.pack(
            df.drop(*left_out), "id", "y", "IF(id < 20, 'holdout', 'fit')"
        )
    )
    for scaling in Scaling:
        packed = encoder.packed(scaling)
        assert dict(packed.rows.dtypes)["numbers"] == "binary"
        np.testing.assert_array_equal(
            collect_design_matrix(packed),
            collect_design_matrix(encoder.design(scaling)),
        )


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_as_matrix_decodes_sliced_batches(kind):
    matrix = np.arange(15.0).reshape(3, 5).T
    batch = pa.record_batch({"x": as_bytes(matrix).cast(kind)})
    for start, stop in [(0, 5), (2, 4), (3, 3)]:
        np.testing.assert_array_equal(
            as_matrix(batch[start:stop], "x", 3), matrix[start:stop]
        )
