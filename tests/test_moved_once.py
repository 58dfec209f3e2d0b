"""Sales are not moved again to be stored, nor twice to build a history."""

from deedstar import jobs
from deedstar.operators import history
from deedstar.operators.facts import facts_of_parcels
from deedstar.plans import star
from deedstar.session import written_copy


def test_history_moves_sales_once(spark, small, monkeypatch):
    plans = []

    def noted(df, name):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written_copy(df, name)

    staged = jobs.corrected_star(spark, small).staged
    monkeypatch.setattr(history, "written_copy", noted)
    history.build_history(history.dated(staged))
    assert len(plans) == 1 and "ReusedExchange" in plans[0].split("Initial Plan")[0]


def test_stored_facts_are_numbered_without_attributes(spark, small, monkeypatch):
    numbered = []
    monkeypatch.setattr(star, "with_sale_keys", lambda rows: numbered.append(rows.columns) or rows)
    built = star.Star(jobs.corrected_star(spark, small).staged)
    assert set(built.corrected_facts().columns) == set(facts_of_parcels(built.fact_rows).columns)
    assert "full_date" not in numbered[1] and "neighborhood_name" not in numbered[0]
    assert "full_date" in built.fact_rows.columns
