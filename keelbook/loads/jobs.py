"""Entry points for the load jobs. Each writes to a new shared directory if none is given."""

from pyspark.sql import DataFrame, SparkSession

from keelbook.loads import id_key_model, natural_key_model, text_rows
from keelbook.loads.rebuild import rebuild
from keelbook.sources.ledger import Ledger
from keelbook.sources.registry import Registry


def rebuild_natural_key_model(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = natural_key_model.NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the thirteen natural-key tables from the valid records and return the row counts."""
    return rebuild(
        Registry.read(spark, data_dir), natural_key_model.MODEL, namespace, output_dir
    )


def rebuild_id_key_model(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = id_key_model.NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the twelve id-keyed tables from the valid records and return the row counts."""
    return rebuild(
        Registry.read(spark, data_dir), id_key_model.MODEL, namespace, output_dir
    )


def append_load_rows(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Insert boat, location and crew text rows and return each row's rejection reason, if any."""
    return text_rows.append(Ledger.open(spark, data_dir, store_dir))


def merge_boat_register(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid registration for each boat and return the updated register."""
    return text_rows.merge_boats(Ledger.open(spark, data_dir, store_dir))
