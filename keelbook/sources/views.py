"""View definitions persisted in a store alongside their tables, so no metastore is needed."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from keelbook.session import apply_defaults
from keelbook.sources.ledger import Delta, Ledger
from keelbook.sources.store import VersionedStore

VIEWS_TABLE = "views"


def publish_view(ledger: Ledger, name: str, sql: str, tables: Iterable[str]) -> None:
    """Create or replace a view definition, and write any of `tables` not yet in the store.

    Both happen in one commit. The view is not materialized, so later commits need not refresh it.
    """
    metadata = ledger.store.notes
    metadata[VIEWS_TABLE] = metadata.get(VIEWS_TABLE, {}) | {name: sql}
    ledger.commit({table: Delta() for table in tables}, logs={})


def attach_store(spark: SparkSession, store_dir: str) -> None:
    """Register the store's tables and views as temporary views, as of the latest commit."""
    store = VersionedStore(spark, store_dir)
    if not store.version:
        raise FileNotFoundError(f"{store_dir} holds no store")
    apply_defaults(spark)
    for table in store:
        store.read(table).createOrReplaceTempView(table)
    for name, sql in store.notes.get(VIEWS_TABLE, {}).items():
        spark.sql(sql).createOrReplaceTempView(name)
