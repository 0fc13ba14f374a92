"""The brand preference job as one plan of DataFrame stages.

`BrandPreferenceRun` builds each stage once, on demand, for one set of source
tables and parameters:

    edges    member events reduced to (device, brand, events, dwell)
    core     edges pruned to the two-threshold core (checkpointed rounds)
    ratings  positive dwell shares of the core, partitioned by device
    flagged  ratings with the restricted flag of their brand
    model    the fitted factor model (checkpointed epochs)
    devices  one scoring row per rated device
    lists    each device's final list, scored without materializing a grid

Every report of the job reads from these stages, so a report never repeats
work the run has already checkpointed.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brand_affinity.config import JobParams
from brand_affinity.operators import exposure, extract, nmf, pruning, ranking, ratings, scoring
from brand_affinity.sources.sinks import publish_orc_table
from brand_affinity.sources.tables import SourceTables

log = logging.getLogger(__name__)


class BrandPreferenceRun:
    def __init__(
        self,
        spark: SparkSession,
        tables: SourceTables,
        params: JobParams | None = None,
        decay: bool = False,
    ):
        self.spark = spark
        self.tables = tables
        self.params = params or JobParams.default()
        self.decay = decay

    # extraction and pruning -------------------------------------------------
    @cached_property
    def edges(self) -> DataFrame:
        """The reduced event log, partitioned by device and checkpointed once,
        so pruning and every report read it without recomputing the joins."""
        return pruning.prepare_edges(extract.member_brand_edges(self.tables, self.params))

    @cached_property
    def _core_and_stats(self):
        p = self.params
        return pruning.core_edges(
            self.edges, p.min_brand_events, p.min_user_events, p.max_broadcast_rows,
            with_stats=True, prepared=True,
        )

    @property
    def core(self) -> DataFrame:
        return self._core_and_stats[0]

    @property
    def partitions(self) -> int:
        """Partitions that the core is kept in; its ratings need no more."""
        return self.core.rdd.getNumPartitions()

    @property
    def round_stats(self):
        return self._core_and_stats[1]

    @cached_property
    def decayed_core(self) -> DataFrame:
        """The core with every event's dwell discounted by its age.

        Pruning counts rows, so the core is the same; the dwell of its
        surviving (device, brand) pairs is recomputed with the discount.
        """
        decayed = extract.member_brand_edges(self.tables, self.params, decay=True)
        keys = self.core.select("userid", "brand_cd")
        cond = (decayed["userid"] == keys["userid"]) & decayed["brand_cd"].eqNullSafe(keys["brand_cd"])
        return decayed.join(keys, cond, "left_semi")

    # ratings and exposure ---------------------------------------------------
    @cached_property
    def ratings(self) -> DataFrame:
        core = self.decayed_core if self.decay else self.core
        positive = ratings.positive_ratings(ratings.dwell_share(core))
        return nmf.prepare_ratings(positive, self.partitions)

    @cached_property
    def restricted(self) -> DataFrame:
        return extract.restricted_brands(self.tables.deals, self.params.restricted_codes)

    @cached_property
    def flagged(self) -> DataFrame:
        return exposure.restricted_exposure(self.ratings, self.restricted, self.params.max_broadcast_rows)

    # model and scoring ------------------------------------------------------
    def fit(self, ratings_df: DataFrame, track_error: bool = False):
        p = self.params
        return nmf.nmf_fit(
            ratings_df, p.n_factors, p.n_epochs, p.reg, p.seed, p.max_broadcast_rows, track_error
        )

    @cached_property
    def model(self) -> nmf.FactorModel:
        return self.fit(self.ratings)[0]

    @cached_property
    def devices(self) -> DataFrame:
        return scoring.device_rows(self.flagged, self.model)

    def grid(self) -> DataFrame:
        return scoring.score_grid(self.devices, self.model, self.restricted, self.params.max_broadcast_rows)

    def ranked(self) -> DataFrame:
        p = self.params
        return scoring.rank_brands(self.devices, self.model, self.restricted, p.k, p.max_broadcast_rows)

    def lists(self) -> DataFrame:
        p = self.params
        return scoring.ranked_lists(self.devices, self.model, self.restricted, p.k, p.max_broadcast_rows)

    def output(self) -> DataFrame:
        return ranking.format_output(self.lists())

    # the whole job ----------------------------------------------------------
    def run_checked(self) -> DataFrame:
        """Build the output rows after the job's guards; log the size report."""
        extract.require_rows(self.edges, "the window's member event log")
        for stage, df in (("before", self.edges), ("after", None)):
            if df is None:
                extract.require_rows(self.core, "the pruned core")
                df = self.core
            s = pruning.interaction_stats(df).first()
            log.info(
                "%s pruning: users=%s brands=%s rows=%s density=%s",
                stage, s["users"], s["brands"], s["events"], s["density"],
            )
        extract.require_rows(self.restricted, "the restricted brand list")
        return self.output()

    def publish(self, table: str, location_root: str) -> DataFrame:
        """Run the job and replace `table` atomically; return the published table."""
        out = self.run_checked()
        publish_orc_table(out, table, location_root)
        return self.spark.table(table)


def interaction_report(run: BrandPreferenceRun) -> DataFrame:
    before = pruning.interaction_stats(run.edges).select(F.lit("before").alias("stage"), "*")
    after = pruning.interaction_stats(run.core).select(F.lit("after").alias("stage"), "*")
    return before.unionByName(after)
