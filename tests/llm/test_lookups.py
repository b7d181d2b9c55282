import pytest

from counterweight.llm import frames
from counterweight.llm.frames import LookupTable


@pytest.mark.parametrize(
    ("value", "is_small"),
    [
        ("struct(id, 'short' AS url)", True),
        ("cast(NULL AS array<string>)", True),
        ("struct(id, repeat('é', 100) AS url)", False),
        ("sequence(1L, 25L)", False),
        ("array(NULL, binary(repeat('x', 200)))", False),
    ],
)
def test_lookup_table_is_broadcast_only_within_byte_limit(
    spark, monkeypatch, value, is_small
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 2_000)
    table = LookupTable(
        spark.range(10).selectExpr("id AS key", f"{value} AS value"), ["key"]
    )
    joined = table.onto(spark.range(40).selectExpr("id", "id % 20 AS key"), ["id"])
    assert (table.size, table.is_small) == (10, is_small)
    assert sorted(row.id for row in joined.collect()) == [*range(10), *range(20, 30)]
