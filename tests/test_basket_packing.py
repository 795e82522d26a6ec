"""Test the binary serialization of baskets in the overlap search."""

import pytest

from tunemesh.operators import block_product, overlap
from tunemesh.workspace import literal_table


@pytest.mark.parametrize(
    ("items", "width"),
    [
        ([0], 0),
        ([0, 255], 1),
        ([1, 256, 2**24 - 1], 3),
        ([-(2**63), -1, 0, 2**63 - 1], 8),
    ],
)
def test_packs_basket_with_minimum_byte_width(spark, items, width):
    entries_df = literal_table(
        spark, [(1, item) for item in items], "feature int, item bigint"
    )
    assert entries_df.agg(overlap._width("item")).first()[0] == width
    (batch,) = (
        overlap._pack_entries(entries_df, "basket", {"item": width}, "feature")
        .toArrow()
        .to_batches()
    )
    assert len(batch["basket_item"][0].as_py()) == width * len(items)
    assert (
        sorted(block_product._decode_field(batch, "basket", "item").tolist()) == items
    )
