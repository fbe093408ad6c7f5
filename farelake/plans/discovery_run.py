"""Discovery run: carriers seen on discovery pages become the route configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators import cards
from farelake.operators import discovery as disc
from farelake.plans.context import Inputs
from farelake.plans.store import VersionedTable


@dataclass
class DiscoveryFrames:
    cards: DataFrame
    frequency: DataFrame
    top: DataFrame


def screened_blocks(inp: Inputs) -> DataFrame:
    """Kept blocks of the discovery pages with their card fields and screening reason."""
    return cards.with_card_fields(inp.blocks_of(inp.searches("discovery")), inp.carrier_list)


def discovery_frames(inp: Inputs, screened: DataFrame | None = None) -> DiscoveryFrames:
    searches = inp.searches("discovery")
    parsed = cards.parse_discovery_screened(screened if screened is not None else screened_blocks(inp), keep=("selector", "ordinal"))
    dcards = disc.discovery_cards(parsed, searches)
    return DiscoveryFrames(cards=dcards, frequency=disc.carrier_frequency(dcards), top=disc.top_carriers(dcards))


def upsert_source(inp: Inputs, top: DataFrame) -> DataFrame:
    return disc.with_route_cities(top, inp.airports)


def run_discovery(inp: Inputs, config_table: VersionedTable, run_folder: str,
                  target: DataFrame | None = None, run_time: Column | None = None) -> DataFrame:
    """Parse discovery pages, weight carriers, keep the top three per route and
    publish the merged configuration as a new version of `config_table`.

    The target is the table's current version, else `target` (the landed
    configuration). Rejected cards and dead routes are written beside the run.
    """
    screened_blocks(inp).write.mode("errorifexists").parquet(f"{run_folder}/cards")  # read once, used for all that follows
    screened = config_table.spark.read.parquet(f"{run_folder}/cards")
    frames = discovery_frames(inp, screened)
    rejected = screened.where(F.col("reason").isNotNull()).select("block_id", "page_id", "reason")
    rejected.write.mode("errorifexists").parquet(f"{run_folder}/rejected_cards")
    disc.dead_routes(inp.t.searches, frames.frequency).write.mode("errorifexists").parquet(
        f"{run_folder}/dead_routes")
    current = config_table.read() if config_table.current_path() else target
    merged = disc.upsert_route_carriers(current, upsert_source(inp, frames.top), run_time)
    config_table.publish(merged)
    return config_table.read()
