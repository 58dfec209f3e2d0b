"""The log of monthly volumes against figures recomputed for every landing date."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from deedstar.operators.staging import copy_rank, latest_lines, line_order, sale_id
from deedstar.schemas import RAW_COLUMNS, SALE_ROWS_SCHEMA
from deedstar.streaming.volume import one_file, read_latest_months, read_volume_changes, start_monthly_volume


def _row(line, day, price, date, file="2023_1_001.csv", **others):
    """A raw row made up for the test."""
    values = dict.fromkeys(RAW_COLUMNS) | {"borough": "1.0", "sale_price": price, "sale_date": date} | others
    return (file, line, dt.datetime(2024, 1, day, 23, 30), *[values[c] for c in RAW_COLUMNS])


ROWS = [
    _row(1, 2, "20000.0", "2023-05-01"), _row(1, 2, "20000.0", "2023-05-01"), _row(2, 2, "30000", "5/9/2023"),
    _row(300, 2, "40000", "2023-06-01"), _row(4, 2, "9999", "2023-05-01"), _row(5, 2, None, None),
    # Corrected: another month, withdrawn, and two lines whose changes cancel out.
    _row(1, 3, "25000", "2023-07-01"), _row(300, 3, "0.0", "2023-06-01"),
    _row(2, 4, "50000", "2023-05-09"), _row(6, 4, "50000", "2023-08-09"),
    _row(2, 5, "60000", "2023-05-09"), _row(7, 5, "70000", "2023-08-01"), _row(7, 5, "80000", "2023-08-01"),
    _row(7, 5, "75000", "2023-09-01", neighborhood="SOHO"),
    _row(2, 6, "50000", "2023-05-09"), _row(8, 6, "1000000", "1996-01-01"), _row(9, 6, None, "junk"),
]


def _expected(spark):
    """Figures from all rows up to each landing date; months that changed."""
    rows = spark.createDataFrame(ROWS, SALE_ROWS_SCHEMA).withColumn("sale_id", sale_id())
    before, log = {}, set()
    for day in sorted({r[2].date() for r in ROWS}):
        now = defaultdict(lambda: (0, 0))
        for r in latest_lines(rows.where(F.to_date("loaded_at") <= F.lit(day))).collect():
            price = float(r.sale_price or 0)
            if price >= 10000 and not r.sale_date.startswith("1996"):
                parts = r.sale_date.split("-") if "-" in r.sale_date else [r.sale_date[-4:], r.sale_date.split("/")[0]]
                month = int(parts[0]), int(parts[1])
                now[month] = now[month][0] + 1, now[month][1] + int(price)
        log |= {(day, *m, *now[m]) for m in {*now, *before} if now[m] != before.get(m, (0, 0))}
        before = dict(now)
    return log, {(*m, *v) for m, v in before.items() if v[0]}


@pytest.mark.parametrize("cuts", [[len(ROWS)], [2, 7, 8, 12, 13, len(ROWS)]], ids=["one batch", "dates cut by batches"])
def test_log_of_corrections(spark, scratch, cuts):
    start = 0
    for end in cuts:
        part = spark.createDataFrame(ROWS[start:end], SALE_ROWS_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        start_monthly_volume(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        start = end
    log, months = _expected(spark)
    found = [tuple(r) for r in read_volume_changes(spark, f"{scratch}/out").collect()]
    assert len(found) == len(log) > 8 and set(found) == log
    assert {tuple(r) for r in read_latest_months(spark, f"{scratch}/out").collect()} == months


def test_copy_rank_sorts_like_line_order(spark):
    """Made-up copies with NULLs, empty texts, prefixes and zero characters."""
    texts = [None, "", "a", "ab", "a\0b", "\0", "é", "a0", "1", "0"]
    rows = [_row(1, 2, x, y, neighborhood=z) for x in texts for y in texts for z in (None, "a", "a\0")]
    frame = spark.createDataFrame(rows, SALE_ROWS_SCHEMA).select(line_order().alias("order"), copy_rank().alias("rank"))
    found = [r.rank for r in frame.orderBy("order").collect()]
    assert found == sorted(found)


def test_no_single_task_sums_all_partitions(spark):
    """A task that sums several partitions holds the memory of all of them."""
    file = one_file(spark.range(100).groupBy("id").count())
    plan = file._jdf.queryExecution().executedPlan().toString()
    assert file.rdd.getNumPartitions() == 1
    assert "Coalesce" not in plan and plan.index("Exchange") < plan.index("HashAggregate")
