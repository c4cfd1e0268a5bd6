"""Simulate a failure on real data and storage to show that an interrupted load is safe to rerun."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.model import Table
from orderlake.operators.joins import union_all
from orderlake.plans.migration import core_layer, load_core, log_progress
from orderlake.plans.totals import core_totals
from orderlake.schema import ORDERS
from orderlake.shop import Source, open_shop
from orderlake.sources.scratch import target_or_scratch


class _SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


def restart_interrupted_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Interrupt a load after writing orders, restart it, rerun it and return core totals per phase.

    Readers must see no new data in the ``stopped`` phase, and the same complete load in the
    ``restarted`` and ``repeated`` phases. The attempts share only the state stored in ``target``.
    """
    target = target_or_scratch(spark, target)
    phases = {
        "stopped": _stop_after_orders,
        "restarted": log_progress,
        "repeated": log_progress,
    }
    phase_totals = []
    for phase, on_written in phases.items():
        layer = core_layer(spark, target)
        shop = open_shop(spark, source, newest_staging=True)
        with suppress(_SimulatedFailure):
            load_core(shop, layer, strict=False, on_written=on_written)
        phase_totals.append(
            core_totals(layer.snapshot()).select(F.lit(phase).alias("phase"), "*")
        )
    return union_all(phase_totals)


def _stop_after_orders(table: Table) -> None:
    if table is ORDERS:
        raise _SimulatedFailure
