"""Run load, merge, publish and audit as one resumable job."""

from pyspark.sql import SparkSession

from stintworks.errors import StoreError
from stintworks.plans.audit.sessions import audit_store
from stintworks.plans.load.loader import load_stores
from stintworks.plans.load.schedule import ALL_RACES, Schedule
from stintworks.plans.merge.warehouse import Warehouse
from stintworks.plans.publish.export import publish_folders
from stintworks.sources.progress import ProgressTracker
from stintworks.sources.store import Store
from stintworks.sources.workspace import save_table


def run_warehouse_pipeline(
    spark: SparkSession, feed_folder: str, root: str, schedule: Schedule = ALL_RACES
) -> Store:
    """Write `stores`, `warehouse`, `published` and `audit` to `root`; return the published store.

    A rerun with the same `root` resumes at the first incomplete stage. A merge that skipped a
    table counts as incomplete and blocks publishing until it is repaired.
    """
    stores_path = f"{root}/stores"
    warehouse_path = f"{root}/warehouse"
    published_path = f"{root}/published"
    stages = {
        "load": lambda: load_stores(Store(spark, feed_folder), stores_path, schedule),
        "merge": lambda: _merge_or_raise(
            Warehouse(spark, warehouse_path), Store(spark, stores_path)
        ),
        "publish": lambda: publish_folders(
            Warehouse(spark, warehouse_path).tables(), published_path
        ),
        "audit": lambda: save_table(
            audit_store(spark, published_path).sessions, "audit", root
        ),
    }
    progress = ProgressTracker(spark, f"{root}/_stages")
    for name, stage in stages.items():
        progress.run_once(name, stage)
    return Store(spark, published_path)


def _merge_or_raise(warehouse: Warehouse, store: Store) -> None:
    warehouse.merge([store])
    if warehouse.refusals:
        failures = "; ".join(
            f"{table} of {source} {reason}"
            for source, table, reason in warehouse.refusals
        )
        raise StoreError(f"The merge is incomplete: {failures}")
