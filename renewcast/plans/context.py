"""Shared derivations of one export snapshot, built lazily and reused within a job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast import vocab
from renewcast.operators import contracts as C
from renewcast.operators import pricing as P
from renewcast.operators import usage as U
from renewcast.operators import visits as V
from renewcast.operators.intervals import event_statistics, statistics_from_counts
from renewcast.session import cut_lineage, persist
from renewcast.sources import ExportTables

DEFAULT_CUTOFF = "2025-01-01"


class Snapshot:
    """The exports of one folder and the intermediate tables every job shares.

    Properties are computed on first use and cached on the object (as lazy
    plans); ``reuse=True`` checkpoints the per-contract activity so that jobs
    reading it several times do not aggregate the visits again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                 hot_threshold: int = 1_000_000, reuse: bool = False):
        self.spark = spark
        self.tables = ExportTables(spark, data_dir)
        self.cutoff = cutoff
        self.kw = {"hot_threshold": hot_threshold}
        self.reuse = reuse

    # -- contracts -------------------------------------------------------
    @cached_property
    def clean_contracts(self) -> DataFrame:
        return C.clean_contracts(self.tables.contracts, self.tables.cancellations)

    @cached_property
    def labelled(self) -> DataFrame:
        """Clean contracts with their renewal label."""
        return C.label_renewals(self.clean_contracts)

    @cached_property
    def known_labels(self) -> DataFrame:
        return self.labelled.filter(F.col("label").isNotNull())

    @cached_property
    def pending(self) -> DataFrame:
        return C.pending_contracts(self.labelled, self.cutoff)

    # -- visits and calls ------------------------------------------------
    @cached_property
    def kept_visit_statistics(self) -> DataFrame:
        """Per (customer, month) figures of the kept visits: one read of the gate log serves
        both the cleaning and the interval matching."""
        return persist(V.kept_visit_statistics(self.tables.visits))

    @cached_property
    def clean_visits(self) -> DataFrame:
        return V.clean_visits(self.tables.visits, statistics=self.kept_visit_statistics, **self.kw)

    @cached_property
    def visit_statistics(self):
        """Month range and hot (customer, month) buckets of the kept visits."""
        return statistics_from_counts(self.kept_visit_statistics, "customer_id", "_n", self.kw["hot_threshold"])

    @cached_property
    def matched_visits(self) -> DataFrame:
        return U.matched_visits(self.clean_visits, self.clean_contracts, statistics=self.visit_statistics, **self.kw)

    @cached_property
    def visit_facts(self) -> DataFrame:
        """Usage and profile per clean contract, from one aggregation of the visits."""
        return U.visit_facts(self.clean_contracts, self.matched_visits)

    @cached_property
    def first_matched_visits(self) -> DataFrame:
        return U.first_match(self.matched_visits)

    @cached_property
    def usage(self) -> DataFrame:
        return U.usage_counts(self.clean_contracts, self.clean_visits)

    @cached_property
    def utilization(self) -> DataFrame:
        return U.utilization(self.usage)

    @cached_property
    def profile(self) -> DataFrame:
        return U.visit_profile(self.first_matched_visits)

    @cached_property
    def assigned_calls(self) -> DataFrame:
        calls = self.tables.activities.select("customer_id", "call_ts", "agent", "source_file")
        stats = event_statistics(self.tables.activities, "call_ts", "customer_id", self.kw["hot_threshold"])
        return U.assign_calls(calls, self.clean_contracts, statistics=stats, **self.kw)

    @cached_property
    def calls(self) -> DataFrame:
        return U.call_counts(self.clean_contracts.select("contract_no"), self.assigned_calls)

    @cached_property
    def activity(self) -> DataFrame:
        activity = U.contract_activity(U.utilization(self.visit_facts), self.calls)
        return cut_lineage(activity) if self.reuse else activity

    # -- prices ----------------------------------------------------------
    @cached_property
    def price_index(self) -> DataFrame:
        return P.unpivot_price_index(self.tables.price_index)

    @cached_property
    def priced(self) -> DataFrame:
        adjusted = P.adjust_for_inflation(self.clean_contracts, self.price_index)
        return P.unit_price(adjusted, vocab.WEEKDAY_PLANS)
