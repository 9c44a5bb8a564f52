"""Daily refresh job: reload tables, publish views, run data quality checks and export revenue.

Each step fully overwrites its output, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from tillhouse.operators import quality
from tillhouse.plans.exports import RevenueExport, export_daily_revenue
from tillhouse.plans.reload import TableReloadResult, reload_folder
from tillhouse.plans.views import publish_views
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh run. Exactly one of `export` and `failure` is set."""

    tables: list[TableReloadResult]
    export: RevenueExport | None = None
    failure: str | None = None


def daily_refresh(
    delivery_dir: str,
    warehouse: Warehouse,
    export_dir: str,
    quarantine: str | None = None,
    extra_columns: bool = False,
) -> RefreshResult:
    """Run the refresh on the CSV delivery in `delivery_dir`. A failed step blocks the export."""
    reload_results = reload_folder(delivery_dir, warehouse, quarantine, extra_columns)
    if rejected_tables := [
        result.table_name for result in reload_results if result.files_refused
    ]:
        return _failed_result(
            reload_results,
            f"files have no header or a wrong one: {', '.join(rejected_tables)}",
        )
    violations = [
        f"{result.table_name} ({result.rows_bad})"
        for result in reload_results
        if result.rows_bad
    ]
    if violations:
        return _failed_result(
            reload_results,
            f"lines break the stored constraints: {', '.join(violations)}",
        )

    publish_views(warehouse)

    try:
        quality.enforce_checks(
            quality.check_stored_tables(warehouse.snapshot().shop_tables())
        )
    except quality.QualityError as error:
        return _failed_result(reload_results, str(error))

    export = export_daily_revenue(warehouse.spark.table("v_daily_revenue"), export_dir)
    log.info(
        "exported %d days worth %s to %s",
        export.row_count,
        export.total_revenue,
        export.path,
    )
    return RefreshResult(reload_results, export)


def _failed_result(
    reload_results: list[TableReloadResult], reason: str
) -> RefreshResult:
    log.error("daily refresh failed, nothing was exported: %s", reason)
    return RefreshResult(reload_results, failure=reason)
