"""Open the registry from any supported directory layout, so that queries can read job output."""

from collections.abc import Callable, Mapping
from functools import cache, partial
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from keelbook.loads import id_key_model, natural_key_model
from keelbook.loads.rebuild import LOAD_DIR, MODEL_NAME, SCHEMAS
from keelbook.sources.ledger import EXTRACTS_DIR, Ledger
from keelbook.sources.registry import Registry
from keelbook.sources.schema import TABLES
from keelbook.sources.store import VersionedStore

_MODELS = {model.name: model for model in (natural_key_model.MODEL, id_key_model.MODEL)}


def open_registry(spark: SparkSession, path: str) -> Registry:
    """Open the registry tables from a directory with one of three layouts.

    - The extracts, as `<table>.parquet`.
    - The store of change or load jobs: the extracts with all committed changes applied.
    - The directory of a rebuilt model, `<output_dir>/<namespace>`: the records accepted by its
      latest rebuild. Data that the model does not store, such as the feeds, is empty or null.
    """
    store = VersionedStore(spark, path)
    if EXTRACTS_DIR in store.notes:
        return Ledger(Registry.read(spark, store.notes[EXTRACTS_DIR]), store).current()
    if MODEL_NAME in store.notes:
        return Registry(spark, _make_extract_reader(store, {}), free_of_copies=TABLES)
    return Registry.read(spark, path)


def open_model_tables(spark: SparkSession, path: str) -> Callable[[str], DataFrame]:
    """Return a function that reads a model's tables by name, all from its latest rebuild."""
    return cache(partial(_read_loaded_rows, _open_model_store(spark, path)))


def model_extracts(
    spark: SparkSession, path: str, sql_overrides: Mapping[str, str]
) -> Callable[[str], DataFrame]:
    """Return a reader for a model's records as extracts, with optional per-extract SQL."""
    return _make_extract_reader(_open_model_store(spark, path), sql_overrides)


def _open_model_store(spark: SparkSession, path: str) -> VersionedStore:
    store = VersionedStore(spark, path)
    if MODEL_NAME not in store.notes:
        raise FileNotFoundError(f"{path} holds no rebuilt model")
    return store


def _read_loaded_rows(home: VersionedStore, table: str) -> DataFrame:
    reader = home.spark.read.schema(home.notes[SCHEMAS][table])
    return reader.parquet(f"{home.root}/{home.notes[LOAD_DIR]}/{table}/verdict=loaded")


def _make_extract_reader(
    home: VersionedStore, sql_overrides: Mapping[str, str]
) -> Callable[[str], DataFrame]:
    """Return a function that reconstructs an extract from the model's tables."""
    spark = home.spark
    queries = {**_MODELS[home.notes[MODEL_NAME]].as_extracts, **sql_overrides}

    def read_extract(name: str) -> DataFrame:
        sql = queries.get(name, "SELECT 1 WHERE false")
        referenced_tables = {
            table for _, table, _, _ in Formatter().parse(sql) if table
        }
        df = spark.sql(
            sql,
            **{table: _read_loaded_rows(home, table) for table in referenced_tables},
        )
        return df.selectExpr(
            *(
                f"CAST({f.name if f.name in df.columns else 'NULL'} AS {f.type}) {f.stored_name}"
                for f in TABLES[name].fields
            )
        )

    return read_extract
