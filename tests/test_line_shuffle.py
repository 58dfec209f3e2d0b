"""How raw lines are moved when their copies are reduced."""

import pytest

from deedstar import jobs
from deedstar.operators import divide, staging
from deedstar.operators.staging import CORRECTED, latest_lines, sale_id, typed_sales


def test_lines_are_moved_once_and_not_sorted_before(spark, small):
    raw = jobs._raw(spark, small)
    plan = latest_lines(raw.withColumn("sale_id", sale_id()))._jdf.queryExecution().sparkPlan().toString()
    before_shuffle = plan.split("Exchange")[-1] if "Exchange" in plan else plan.split("REPARTITION_BY_COL")[-1]
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "Aggregate" not in plan and "Sort" not in before_shuffle and "min_by" not in plan


def test_views_of_staging_build_no_history(spark, small, monkeypatch):
    from deedstar.plans import star

    def fail(*_):
        raise AssertionError("staging is enough")

    monkeypatch.setattr(jobs, "_stars", {})
    monkeypatch.setattr(star, "build_history", fail)
    assert jobs.price_per_square_foot(spark, small).count() > 0
    assert jobs.building_class_median_price(spark, small).count() > 0


@pytest.mark.parametrize("most_keys", [divide.MOST_KEYS, 0])
def test_only_lines_with_several_copies_are_moved(spark, small, monkeypatch, most_keys):
    raw = jobs._raw(spark, small).where("sale_price > '1'").limit(40).localCheckpoint()
    again = raw.orderBy("source_file", "source_row").limit(3).selectExpr("* except (loaded_at)", "loaded_at + interval 1 day as loaded_at")
    moved = []

    def noted(rows):
        moved.append(rows.count())
        return latest_lines(rows)

    monkeypatch.setattr(divide, "MOST_KEYS", most_keys)
    monkeypatch.setattr(staging, "latest_lines", noted)
    lines = raw.dropDuplicates(["source_file", "source_row"]).localCheckpoint()
    both = lines.unionByName(again.dropDuplicates(["source_file", "source_row"]))
    repeated = both.count() - lines.count()
    typed = typed_sales(both, CORRECTED)
    assert typed.exceptAll(typed_sales(lines, CORRECTED)).isEmpty() and typed.count() == typed.select("sale_id").distinct().count()
    assert moved[0] == (2 * repeated if most_keys else both.count())
