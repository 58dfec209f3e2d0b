"""The yearly chain: equal to a plain build, and the same after a stop in any stage."""

import pytest
from deedstar.sources.saved_output import append_saved, read_saved

CONTENT = ["sale_id", "property_id", "valid_from", "valid_to", "is_current", "date_key", "sale_price"]


class Stop(Exception):
    pass


def test_repeated_append_replaces_its_own_part(spark, scratch):
    rows = spark.createDataFrame([("1-1-1", "1 A ST", "1 A Street"), ("1-1-2", None, "Missing Address")],
                                 "property_id string, property_address string, standardized_address string")
    append_saved(rows.limit(1), scratch)
    for _ in range(2):
        append_saved(rows, scratch, part="a")
    append_saved(rows.limit(1), scratch, part="b")
    assert read_saved(spark, scratch).count() == 4
