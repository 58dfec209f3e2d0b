"""Type 2 property history (the property dimension).

Per parcel, staged sales are ordered by sale date, sale_id and standardized
address (NULLs last).  A sale opens a version when it is the parcel's first or
when a tracked attribute differs from the previous sale's (NULL equals NULL).
A version is valid from its sale date up to the next version's date; the last
one is current.  Untracked attributes come from the opening sale.

Sales are processed in (parcel, day) groups and stitched together per parcel
through a one-row-per-group table, so a parcel with a huge share of all sales
is still spread over many tasks.  The group table also says, for every
(parcel, day), which version is valid at the end of that day; the sales fact
uses it to attach each sale to its version with an equi-join instead of a
range join.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedstar.operators.keys import dense_keys
from deedstar.operators.segments import same_values
from deedstar.schemas import CARRIED_COLUMNS, DIM_PROPERTY_COLUMNS, TRACKED_COLUMNS
from deedstar.session import written_copy

# Stand-in day for undated sales: they form one group ordered after all days.
_UNDATED_DAY = dt.date(9999, 12, 31)

GROUP_KEY = ["property_id", "_undated", "_day"]
VERSION_KEY = ["property_id", "_v_undated", "_v_day", "_v_rn"]


class History(NamedTuple):
    """The keyed dimension and, per (parcel, day), the version valid at the day's end."""

    dim: DataFrame
    day_versions: DataFrame


def with_group_key(df: DataFrame) -> DataFrame:
    d = F.col("sale_date")
    return df.withColumn("_undated", d.isNull()).withColumn("_day", F.coalesce(d, F.lit(_UNDATED_DAY)))


def _in_day_order(attributes: list[str]) -> list:
    # Sale order within a day, then every copied attribute so that equal
    # keys still have one consistent order.
    return [
        F.col("sale_id").asc_nulls_last(),
        F.col("standardized_address").asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in attributes],
    ]


def sales_in_day_order(staged: DataFrame, tracked: list[str] = TRACKED_COLUMNS) -> DataFrame:
    """Sales numbered within their (parcel, day) group, flagged where a tracked value changes.

    The window is partitioned by parcel and day, never by parcel alone.
    """
    carried = [c for c in CARRIED_COLUMNS if c not in tracked]
    cols = ["property_id", "sale_id", "sale_date", *dict.fromkeys(tracked + carried + ["standardized_address"])]
    rows = with_group_key(staged.select(*cols))
    t = F.struct(*[F.col(c) for c in tracked])
    in_day = Window.partitionBy(*GROUP_KEY).orderBy(*_in_day_order(tracked + carried))
    rows = rows.withColumn("_rn", F.row_number().over(in_day)).withColumn("_prev_t", F.lag(t).over(in_day))
    changed_in_day = (F.col("_rn") > 1) & ~same_values(t, F.col("_prev_t"), tracked)
    return rows.withColumn("_changed_in_day", changed_in_day)


def build_history(staged: DataFrame, tracked: list[str] = TRACKED_COLUMNS) -> History:
    """Versions of every parcel in ``staged``, keyed 1..n by (parcel, version order)."""
    rows = sales_in_day_order(staged, tracked)
    t = F.struct(*[F.col(c) for c in tracked])

    # One row per (parcel, day): the day's first and last tracked values and
    # its last in-day change.  Same partitioning as the window, so no shuffle.
    # Groups and versions are computed in one plan, which moves the sales once
    # for both; the day stands for the sale date, so that both read the same columns.
    groups = rows.groupBy(*GROUP_KEY).agg(
        F.min_by(t, F.col("_rn")).alias("_first_t"),
        F.max_by(t, F.col("_rn")).alias("_last_t"),
        F.max(F.when(F.col("_changed_in_day"), F.col("_rn"))).alias("_last_in_day_change"),
    )
    # Across a parcel's days (at most one row per calendar day): does the
    # day's first sale differ from the previous day's last, which sale is the
    # day's last opening, when does the next version open, and which version
    # is valid at the end of the day.
    across = Window.partitionBy("property_id").orderBy("_undated", "_day")
    groups = groups.withColumn("_grn", F.row_number().over(across)).withColumn(
        "_prev_last_t", F.lag("_last_t").over(across)
    )
    first_opens = (F.col("_grn") == 1) | ~same_values(F.col("_first_t"), F.col("_prev_last_t"), tracked)
    groups = groups.withColumn("_first_opens", first_opens).withColumn(
        "_last_change_rn", F.coalesce(F.col("_last_in_day_change"), F.when(F.col("_first_opens"), F.lit(1)))
    )
    opens = F.col("_last_change_rn").isNotNull()
    # Backwards, so that the minimum runs along instead of being taken anew for every day.
    backwards = Window.partitionBy("property_id").orderBy(F.col("_undated").desc(), F.col("_day").desc())
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    upto = across.rowsBetween(Window.unboundedPreceding, 0)
    groups = groups.select(
        *GROUP_KEY,
        "_first_opens",
        "_last_change_rn",
        F.min(F.when(opens & ~F.col("_undated"), F.col("_day"))).over(later).alias("_next_open_day"),
        F.last(
            F.when(opens, F.struct(F.col("_undated"), F.col("_day"), F.col("_last_change_rn"))), ignorenulls=True
        )
        .over(upto)
        .alias("_valid"),
    )

    # Versions are opened by in-day changes, or by a day's first sale when it
    # differs from the day before.  A version ends where the next one opens:
    # later the same day (an empty interval), or on the next opening day.
    # The first sale of every day is kept, opening or not: it tells the day's version.
    candidates = rows.where((F.col("_rn") == 1) | F.col("_changed_in_day"))
    sale_date = F.when(~F.col("_undated"), F.col("_day"))
    valid_to = F.when(F.col("_rn") < F.col("_last_change_rn"), sale_date).otherwise(F.col("_next_open_day"))
    attributes = F.struct(
        *CARRIED_COLUMNS,
        *[c for c in tracked if c != "standardized_address"],
        F.col("standardized_address").alias("property_address"),
        sale_date.alias("valid_from"),
        valid_to.alias("valid_to"),
    )
    days = written_copy(
        candidates.join(groups, GROUP_KEY).select(
            *GROUP_KEY, "_rn", "_valid", F.when((F.col("_rn") > 1) | F.col("_first_opens"), attributes).alias("_version")
        ),
        "history",
    )
    versions = days.where(F.col("_version").isNotNull()).select(
        "property_id",
        "_version.*",
        F.col("_undated").alias("_v_undated"),
        F.col("_day").alias("_v_day"),
        F.col("_rn").alias("_v_rn"),
    ).withColumn("is_current", F.col("valid_to").isNull())
    keyed = dense_keys(
        versions,
        [F.col("property_id"), F.col("_v_undated"), F.col("_v_day"), F.col("_v_rn")],
        "property_key",
    )
    day_versions = days.where(F.col("_rn") == 1).select(
        *GROUP_KEY,
        F.col("_valid._undated").alias("_v_undated"),
        F.col("_valid._day").alias("_v_day"),
        F.col("_valid._last_change_rn").alias("_v_rn"),
    )
    return History(keyed, day_versions)


def dim_columns(dim: DataFrame) -> DataFrame:
    return dim.select(*DIM_PROPERTY_COLUMNS)


def dim_property(staged: DataFrame) -> DataFrame:
    """The property dimension from all staged sales, undated ones included."""
    return dim_columns(build_history(staged).dim)


def dated(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("sale_date").isNotNull())
