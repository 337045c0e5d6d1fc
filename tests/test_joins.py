"""Tests for join strategies when a lookup table is too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from riskmesh.ml.encoding import CategoryEncoder
from riskmesh.operators import joins
from riskmesh.plans.geocoding import Geocoder


@pytest.mark.parametrize("key", ["id", "if(id % 2 = 0, 7, nullif(id, 9))"])
def test_uses_sort_merge_join_only_if_lookup_may_exceed_task_memory(
    spark, no_broadcast, monkeypatch, capsys, key
):
    facts = spark.range(20_000).selectExpr("id", f"{key} AS key")
    lookup = spark.range(5_000).selectExpr("id AS key", "id * 3 AS value")

    def run_join(unique_keys: bool) -> tuple[bool, set]:
        joined = joins.lookup_join(facts, lookup, ["key"], unique_keys=unique_keys)
        joined.explain()
        rows = joined.collect()
        assert len(rows) == 20_000
        return "SortMergeJoin" in capsys.readouterr().out, set(rows)

    uses_sort_merge, expected = run_join(unique_keys=False)
    assert uses_sort_merge and run_join(unique_keys=True) == (False, expected)
    monkeypatch.setattr(joins, "_HASHED_BYTES_PER_TASK", 10)
    assert run_join(unique_keys=True) == (True, expected)


def test_address_matching_avoids_sort(spark, no_broadcast, capsys):
    streets = spark.sql(
        "SELECT 'A' cidade, 'B' bairro, 'C' rua, 'a98000002000000' cell"
    )
    addresses = spark.sql(
        "SELECT 'A' city, 'B' neighbourhood, 'C' street, 'C' street_prefix"
    )
    matched = Geocoder.build(streets).match(addresses)
    matched.explain()
    assert "Sort" not in capsys.readouterr().out
    assert [row.address_stage for row in matched.collect()] == ["exact"]


def test_high_cardinality_encoding_avoids_sort(spark, no_broadcast, capsys):
    df = spark.range(300).selectExpr("id % 100 AS spot", "2D AS label")
    encoded = CategoryEncoder.fit(df, ["spot"], "label", lit(0)).apply(df)
    encoded.explain()
    assert "Sort" not in capsys.readouterr().out
    assert [row["_encoded_spot"] for row in encoded.collect()] == [2.0] * 300
