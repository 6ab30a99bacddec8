"""Allocate limited supply to all-or-nothing orders, first come, first served."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join, union_all
from houselights.operators.ordering import GroupSpec, accumulate, running_sum
from houselights.sources.scratch import frees_scratch, materialize


@frees_scratch
def unfilled_orders(lines: DataFrame, order: str, item: Sequence[str]) -> DataFrame:
    """Return the orders rejected when supply is allocated all-or-nothing by ascending `order`.

    `lines` has one row per order and item, with the requested `amount` and the item's `supply`.

    Each iteration applies two bounds. An order is filled if supply covers it plus all earlier
    orders not yet rejected, and rejected if supply cannot cover it plus the earlier filled orders.
    Most orders are far from where supply runs out, so few iterations process more than a few lines.
    """
    pending = materialize(lines.select(order, *item, "amount", "supply"))
    rejected_dfs = [pending.select(order).limit(0)]
    item_groups = GroupSpec.of(pending, *item)
    amount, supply = F.col("amount"), F.col("supply")
    while not pending.isEmpty():
        rejected_orders = pending.where(amount > supply).select(order).distinct()
        rejected_dfs.append(rejected_orders)
        candidates = skew_safe_join(pending, rejected_orders, order, "left_anti")
        cumulative_demand = accumulate(
            candidates, item_groups, [order], {"asked": running_sum(amount)}
        )
        unresolved_orders = materialize(
            cumulative_demand.where(F.col("asked") > supply).select(order).distinct()
        )

        # Reduce each unresolved line's supply by the amount allocated to earlier filled orders.
        flagged = skew_safe_join(
            candidates, unresolved_orders.withColumn("open", F.lit(True)), order
        )
        allocated = running_sum(F.when(F.isnull("open"), amount).otherwise(0))
        remaining = accumulate(
            flagged, item_groups, [order], {"given": allocated}
        ).where("open")
        remaining = remaining.withColumn("supply", supply - F.col("given"))
        pending = materialize(remaining.select(*pending.columns))
    return union_all(rejected_dfs)
