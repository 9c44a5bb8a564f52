"""Upserts and deletes for stored orders."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import timestamp_literal, now
from tillhouse.operators import integrity, validation
from tillhouse.operators.pruning import prune_to_batch_keys
from tillhouse.operators.validation import ERRORS_COLUMN
from tillhouse.plans.quarantine import write_quarantine
from tillhouse.plans.summary import adjust_summary
from tillhouse.schema import ORDER_ITEMS, ORDERS
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.warehouse import Snapshot, Warehouse


def upsert_orders(
    lines: DataFrame,
    warehouse: Warehouse,
    quarantine_dir: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert orders, using the last valid input row for each `order_id`.

    Updated orders keep their `created_at`. Invalid rows are written to `quarantine_dir`. Returns
    the `order_id` and `merge_action` (`inserted` or `updated`) of every order that changed.
    """
    value_columns = ", ".join(ORDERS.columns[1:])
    with warehouse.change() as change:
        validated = checkpoint(_validate_order_lines(lines, change))
        incoming = (
            validated.filter(f"{ERRORS_COLUMN} IS NULL")
            .selectExpr(
                "line_no", *(f"{column}_value AS {column}" for column in ORDERS.columns)
            )
            .groupBy("order_id")
            .agg(F.expr(f"max_by(struct({value_columns}), line_no) AS new"))
        )
        existing = prune_to_batch_keys(
            change.read(ORDERS.name), incoming, ["order_id"]
        ).selectExpr("order_id", f"struct({value_columns}) AS old", "created_at")
        changed = checkpoint(
            incoming.join(existing, "order_id", "left").filter("NOT new <=> old")
        )
        created_at = F.nvl2("old", "created_at", timestamp_literal(loaded_at or now()))
        upserts = changed.select("order_id", "new.*", created_at.alias("created_at"))
        replaced = changed.filter("old IS NOT NULL").select("order_id", "old.*")
        change.remove(ORDERS.name, replaced.select("order_id"))
        run_concurrently(
            change.spark,
            [
                partial(write_quarantine, validated, ORDERS, quarantine_dir),
                partial(change.append, ORDERS.name, upserts),
                partial(adjust_summary, change, added=upserts, removed=replaced),
            ],
        )
    return changed.selectExpr(
        "order_id", "IF(old IS NULL, 'inserted', 'updated') AS merge_action"
    )


def _validate_order_lines(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Validate rows for an upsert. Unlike a load, this allows duplicate and existing order ids."""
    rules = [
        *validation.format_rules(ORDERS),
        *validation.column_rules(ORDERS),
        *validation.foreign_key_rules(ORDERS),
    ]
    parent_keys = integrity.get_referenced_parent_keys(
        lines, ORDERS, lambda parent: snapshot.read(parent.name)
    )
    flagged = integrity.flag_foreign_keys(lines, ORDERS, parent_keys)
    return validation.with_errors(
        integrity.with_typed_values(flagged, ORDERS.fields), rules
    )


def delete_orders(order_ids: DataFrame, warehouse: Warehouse) -> None:
    """Delete the orders listed in the `order_id` column, cascading to their items.

    Ids with no matching stored order are ignored, even if orphaned items reference them.
    """
    with warehouse.change() as change:
        to_delete = checkpoint(
            change.read(ORDERS.name).join(order_ids, "order_id", "left_semi")
        )
        run_concurrently(
            change.spark,
            [
                partial(change.remove, ORDERS.name, to_delete.select("order_id")),
                partial(change.remove, ORDER_ITEMS.name, to_delete.select("order_id")),
                partial(adjust_summary, change, removed=to_delete),
            ],
        )
