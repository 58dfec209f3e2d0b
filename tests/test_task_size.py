"""How much a task sorts when tables are large."""

from deedstar.operators.staging import CORRECTED, ORIGINAL, stage_sales
from deedstar.session import apply_recommended_conf, read_table

MOST_MEGABYTES = 64


def _megabytes(spark, name):
    return spark._jsparkSession.sessionState().conf().getConfString(f"spark.sql.adaptive.{name}").removesuffix("m")


def test_large_parcels_and_tasks_are_split_before_they_spill(spark):
    apply_recommended_conf(spark)
    for name in ("advisoryPartitionSizeInBytes", "skewJoin.skewedPartitionThresholdInBytes"):
        assert int(_megabytes(spark, name)) <= MOST_MEGABYTES


def test_staging_does_not_sort_the_sales_of_a_parcel(spark, small):
    for mode in (ORIGINAL, CORRECTED):
        staged = stage_sales(read_table(spark, small, "sale_rows"), read_table(spark, small, "address_results"), mode)
        plan = staged._jdf.queryExecution().sparkPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
