"""Inputs of one job run, derived lazily from a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.carriers import carrier_names
from farelake.operators import airports as ap
from farelake.operators import cards
from farelake.operators.config import route_config, route_targets
from farelake.operators.dims import sized_broadcast
from farelake.operators import coverage as cov
from farelake.operators.history import history_of, valid_landed
from farelake.session import use_utc
from farelake.sources.tables import Tables


class Inputs:
    """Tables of a data folder and the frames most jobs derive from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.t = Tables(spark, data_dir)

    @cached_property
    def history(self) -> DataFrame:
        """What an empty history holds after appending all landed observations."""
        return history_of(self.t.fare_observations)

    @cached_property
    def calendar_days(self) -> DataFrame:
        """Every day from the history's first to its last scrape day.

        Read from the valid landed rows: each of them leaves a history row on
        its own scrape day, so their span is the history's, without the
        deduplication the history itself needs.
        """
        return cov.scrape_days(valid_landed(self.t.fare_observations))

    @cached_property
    def airports(self) -> DataFrame:
        return ap.load_airports(self.t.airport_list)

    @cached_property
    def distances(self) -> DataFrame:
        return sized_broadcast(ap.route_distances(self.airports))

    @cached_property
    def carrier_list(self) -> list[str]:
        return carrier_names(self.t.carriers)

    @cached_property
    def config(self) -> DataFrame:
        return route_config(self.t.route_carriers)

    @cached_property
    def targets(self) -> DataFrame:
        return route_targets(self.config)

    @cached_property
    def kept_blocks(self) -> DataFrame:
        return cards.dedup_blocks(self.t.card_blocks)

    @cached_property
    def screened(self) -> DataFrame:
        return cards.screen(self.kept_blocks, self.carrier_list)

    def searches(self, purpose: str | None = None, ok_only: bool = False) -> DataFrame:
        s = self.t.searches
        if purpose is not None:
            s = s.where(F.col("purpose") == purpose)
        if ok_only:
            s = s.where(F.col("http_status") == 200)
        return s

    def blocks_of(self, searches: DataFrame) -> DataFrame:
        """Kept blocks of the given searches' pages."""
        return cards.dedup_blocks(self.t.card_blocks.join(searches.select("page_id"), "page_id", "left_semi"))
