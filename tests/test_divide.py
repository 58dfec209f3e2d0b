"""Rows with certain keys are set apart without moving the others."""

import pytest

from deedstar.operators import divide


@pytest.mark.parametrize("most_keys", [divide.MOST_KEYS, 0])
def test_rows_are_chosen_as_by_plain_joins(spark, monkeypatch, most_keys):
    monkeypatch.setattr(divide, "MOST_KEYS", most_keys)
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4)], "k string, v int")
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("z",)], "k string")
    assert sorted(r.v for r in divide.without_keys(rows, "k", keys).collect()) == [2, 3, 4]
    assert sorted(r.v for r in divide.with_keys(rows, "k", keys).collect()) == [1, 1]
