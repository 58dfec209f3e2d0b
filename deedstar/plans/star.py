"""Building the star schema from raw sale lines and saved address results."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.operators.calendar import dim_date
from deedstar.operators.facts import (
    CALENDAR_ATTRIBUTES,
    fact_columns,
    fact_original,
    fact_rows_corrected,
    fact_rows_original,
    facts_of_parcels,
    with_calendar,
    with_sale_keys,
)
from deedstar.operators.history import History, build_history, dated, dim_columns
from deedstar.operators.staging import CORRECTED, ORIGINAL, stage_sales
from deedstar.session import reliable_checkpoint


class Star:
    """A star over materialized staging.

    The history and the fact are built when they are first read, so a job that
    needs only staging or the history does no work for the rest.
    """

    def __init__(self, staged: DataFrame, mode: str = CORRECTED):
        self.staged = staged
        self._corrected = mode == CORRECTED

    @cached_property
    def _history(self) -> History:
        return build_history(dated(self.staged) if self._corrected else self.staged)

    @property
    def dim_property(self) -> DataFrame:
        return dim_columns(self._history.dim)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.staged.sparkSession)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The keyed fact with version and calendar attributes."""
        if self._corrected:
            # Sales are numbered without the attributes of their day, which are joined in place.
            rows = fact_rows_corrected(self.staged, self._history, self.dim_date).drop(*CALENDAR_ATTRIBUTES)
            return with_calendar(with_sale_keys(rows), self.dim_date)
        return fact_rows_original(self.staged, self.dim_property, self.dim_date)

    @cached_property
    def fact(self) -> DataFrame:
        if self._corrected:
            return fact_columns(self.fact_rows)
        return fact_original(self.staged, self.dim_property, self.dim_date)

    def corrected_facts(self) -> DataFrame:
        """The keyed corrected fact and the parcel of every row, as a warehouse stores it."""
        return with_sale_keys(facts_of_parcels(fact_rows_corrected(self.staged, self._history, self.dim_date)))

    def market_sales(self) -> DataFrame:
        """Market sales (price at least the threshold) with version and calendar attributes."""
        return self.fact_rows.where(F.col("is_valid_market_sale") == F.lit(1))


def build_star(raw: DataFrame, results: DataFrame, mode: str = CORRECTED) -> Star:
    """Stage ``raw`` with the saved ``results`` for a star.

    Staging is materialized once in the checkpoint folder and read by both the
    history and the fact.
    """
    if mode not in (ORIGINAL, CORRECTED):
        raise ValueError(f"unknown mode {mode!r}")
    staged = reliable_checkpoint(stage_sales(raw, results, mode))
    return Star(staged, mode)
