"""Access to the warehouse tables and the derived lookups used by jobs and reports."""

from dataclasses import replace
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.lookups import Lookup
from tillroll.plans import calendar, catalogue, config, opt_ins, reporting, status
from tillroll.plans.calendar import CalendarContext
from tillroll.session import run_concurrently
from tillroll.sources.schemas import materialize_as_literals
from tillroll.sources.tables import Tables
from tillroll.vocabulary import DEFAULT_CODES, FEEDS, Codes

_CONFIGURATION = ["system_setting", "company"]
_STATUS_RULES = [
    "store_option",
    "initiative",
    "fiscal_calendar",
    "type_code",
    *_CONFIGURATION,
]
FLAG_INPUTS = [*FEEDS, "sku", *_CONFIGURATION]
STATUS_INPUTS = ["retail_reporting", *_STATUS_RULES]


class Warehouse(Tables):
    """A view of the tables scoped to a single run.

    File listings for the configuration tables are cached on first use, so all steps of a run see the same
    configuration. Create a new ``Warehouse`` to pick up changes. Feeds and targets are re-read on every access.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        locations: dict[str, str] | None = None,
        codes: Codes = DEFAULT_CODES,
    ):
        super().__init__(spark, data_dir, locations)
        self.codes = codes
        self._contexts: dict[date, CalendarContext | None] = {}

    def with_setting(self, setting_name: str) -> Self:
        """Return a new ``Warehouse`` over the same tables, configured by the given stored setting."""
        return type(self)(
            self.spark,
            self.folder,
            self.locations,
            replace(self.codes, setting_name=setting_name),
        )

    @cached_property
    def placeholders(self) -> DataFrame:
        return config.placeholder_config(
            self["system_setting"], self["company"], self.codes
        )

    @cached_property
    def role_lookup(self) -> Lookup:
        self.check("sku", *_CONFIGURATION)
        return catalogue.prepare_material_lookup(
            catalogue.material_roles(self["sku"], self.placeholders)
        )

    @cached_property
    def material_roles(self) -> DataFrame:
        return broadcast_if_small(self.role_lookup.rows)

    @cached_property
    def cutoff_entries(self) -> DataFrame:
        return config.cutoff_config(self["system_setting"], self["company"], self.codes)

    @cached_property
    def cutoffs(self) -> DataFrame:
        """Category cutoffs: at most one row per company table row, plus one for all unresolved entries."""
        return materialize_as_literals(config.get_category_cutoffs(self.cutoff_entries))

    @cached_property
    def cycles(self) -> DataFrame:
        return calendar.get_periods(
            self["fiscal_calendar"], self["type_code"], self.codes.cycle_period
        )

    @cached_property
    def quarters(self) -> DataFrame:
        return calendar.get_periods(
            self["fiscal_calendar"], self["type_code"], self.codes.quarter_period
        )

    @cached_property
    def incentives(self) -> DataFrame:
        return opt_ins.get_scan_incentives(
            self["initiative"], self["type_code"], self.codes
        )

    @cached_property
    def enrolments(self) -> DataFrame:
        return opt_ins.enrolments(self["store_option"], self.incentives, self.codes)

    @cached_property
    def status_types(self) -> DataFrame:
        return config.get_active_types(
            self["type_code"], "attribute", self.codes.status_attribute
        )

    @cached_property
    def status_type_id(self) -> str | None:
        """The id of the attribute type under which new statuses are stored."""
        return self.status_types.agg(F.min("type_id")).first()[0]

    def status_versions(self) -> DataFrame:
        """Return the active versions of the programme status attribute."""
        return config.filter_by_type(
            self["store_attribute"].where("active"), "type_id", self.status_types
        )

    def calendar_contexts(self, *run_dates: date) -> dict[date, CalendarContext | None]:
        if uncached_dates := [day for day in run_dates if day not in self._contexts]:
            self._contexts |= dict.fromkeys(
                uncached_dates
            ) | calendar.get_calendar_contexts(
                self.cycles, self.quarters, *uncached_dates
            )
        return {day: self._contexts[day] for day in run_dates}

    def calendar_context(self, run_date: date) -> CalendarContext | None:
        return self.calendar_contexts(run_date)[run_date]

    def load_status_rules(self, *run_dates: date) -> Self:
        """Preload the status dependencies for these dates concurrently, instead of lazily one at a time."""
        self.check(*_STATUS_RULES)
        run_concurrently(
            self.spark,
            lambda: self.calendar_contexts(*run_dates),
            lambda: self.cutoffs,
            lambda: self.enrolments,
            lambda: self.status_type_id,
        )
        return self

    def flags(self) -> DataFrame:
        return reporting.store_category_flags(self.lines, self.role_lookup)

    def new_retail_rows(self, target: DataFrame) -> DataFrame:
        return reporting.new_retail_rows(
            self.flags(),
            reporting.copartition_with_flags(target, self.lines, self.role_lookup),
        )

    def opt_ins(self, run_date: date) -> DataFrame:
        return opt_ins.get_effective_opt_ins(self.enrolments, self.cutoffs, run_date)

    def first_submissions(self) -> DataFrame:
        return status.first_submissions(self["retail_reporting"], self.cutoffs)

    def statuses(self, earliest_submissions: DataFrame, run_date: date) -> DataFrame:
        return status.classify_status(
            earliest_submissions,
            self.opt_ins(run_date),
            self.calendar_context(run_date),
        )

    def status_changes(
        self, earliest_submissions: DataFrame, history: DataFrame, run_date: date
    ) -> DataFrame:
        statuses = self.statuses(earliest_submissions, run_date)
        return status.status_changes(
            statuses, history, self.status_type_id, self.calendar_context(run_date)
        )
