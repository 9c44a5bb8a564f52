"""Table maintenance: compaction and detection of unreferenced data directories."""

from __future__ import annotations

from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.warehouse import Transaction, Warehouse


def compact_table(txn: Transaction, table: str) -> None:
    """Rewrite a table as a single batch of large files, purging deleted rows."""
    txn.replace(table, txn.read(table).hint("rebalance"))


def find_unused_folders(warehouse: Warehouse) -> list[str]:
    """Return data directories that no table references. Delete them only when no job is running."""
    snapshot, unused_paths = warehouse.snapshot(), []
    root = HadoopPath(warehouse.spark, warehouse.root)
    for table in (
        name for name in root.names() if snapshot.has(name.removesuffix("_removed"))
    ):
        active_dirs = snapshot.folders(table) if snapshot.has(table) else {}
        for data_dir in (root / table / name for name in (root / table).names()):
            if str(data_dir) not in active_dirs:
                unused_paths.append(str(data_dir))
            elif batch_ranges := active_dirs[str(data_dir)]:
                active_batches = {
                    f"batch={n}"
                    for first, last in batch_ranges
                    for n in range(first, last + 1)
                }
                existing_batches = {
                    name for name in data_dir.names() if name.startswith("batch=")
                }
                unused_paths += [
                    f"{data_dir}/{name}" for name in existing_batches - active_batches
                ]
    return sorted(unused_paths)
