"""Load the extracts into a set of catalog tables that satisfy all constraints.

Parquet enforces no constraints, so each table's rows are validated first, parents before children,
and then written once, partitioned into loaded and rejected rows. The catalog is updated only after
all tables are written. The tables are external and each run has its own directory, so the output
of an earlier or interrupted run is superseded without deleting any files.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelbook.functions.rules import any_null, first_violation
from keelbook.operators.joins import per_key, find_duplicate_values, union_all
from keelbook.operators.sparse import sparse_left_join, may_repeat
from keelbook.session import run_concurrently, run_in_dependency_order
from keelbook.sources.files import FileSystemClient
from keelbook.sources.registry import Registry
from keelbook.sources.store import VersionedStore, table_writer
from keelbook.sources.workspace import scratch_scope, get_scratch_dir, stage

REJECTED_ROWS = "refused_rows"
MODEL_NAME = "model"
LOAD_DIR = "load_dir"
SCHEMAS = "schemas"
_REJECTED_SCHEMA = "table_name string, reason string, record string"

# One (extract name, foreign key columns) pair for each reference to a parent table.
_Referrers = tuple[tuple[str, tuple[str, ...]], ...]


class _ParentLookup(NamedTuple):
    """A parent table lookup, using the parent's column names; shared by equivalent references."""

    table: str
    keys: tuple[str, ...]
    values: tuple[str, ...]


@dataclass(frozen=True)
class ParentReference:
    """A foreign key to a loaded row of a parent table.

    Attributes:
        table: Name of the parent model table.
        on: Join keys, as a mapping from source column to parent column.
        takes: Columns to add from the parent, such as its id, mapped to their names in the parent.
        optional: Whether the foreign key is nullable.
    """

    table: str
    on: Mapping[str, str]
    takes: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False

    @property
    def lookup(self) -> _ParentLookup:
        return _ParentLookup(
            self.table, tuple(self.on.values()), tuple(self.takes.values())
        )


@dataclass(frozen=True)
class ModelTable:
    """A model table definition. A rejected row's reason is the first constraint it violates.

    Attributes:
        name: Table name in the catalog.
        source: Returns the deduplicated rows to load, given the extracts and the tables in `after`.
            Columns prefixed with `_` are omitted from a rejected row's record.
        columns: SQL expression for each column, over the source and the columns added from parents.
        required: Columns that must not be null (`missing_value`).
        widths: Maximum length of each string column, in code points (`too_long`).
        flags: Helper columns used only by the checks. Each is true for the keys that its function
            finds in the extracts, and null otherwise.
        checks: Conditions that must not be false, keyed by rejection reason.
        unique: Column sets whose non-null values must be unique in the source (`not_unique`).
        parents: Foreign keys by role; the parent row must have been loaded (`<role>_not_loaded`).
        link_columns: Source columns that link back to the extracts; hidden in the catalog.
        after: Model tables that `source` depends on.
        in_place: Whether to look up only the keys and shuffle only the rows with violations.
            Suits a large table that needs nothing from its parents except their `usual_id`.
        keys_from: For a table validated in place, the extract that `source` only deduplicates and
            projects. Duplicates add no keys, so lookups read the extract without deduplicating it
            each time, and all such tables with the same parent share a single lookup.
    """

    name: str
    source: Callable[..., DataFrame]
    columns: Sequence[str]
    required: Sequence[str] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    flags: Mapping[str, Callable[[Registry], DataFrame]] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    unique: Sequence[Sequence[str]] = ()
    parents: Mapping[str, ParentReference] = field(default_factory=dict)
    link_columns: Sequence[str] = ()
    after: Sequence[str] = ()
    in_place: bool = False
    keys_from: str | None = None


@dataclass(frozen=True)
class Model:
    """A set of tables with constraints.

    Attributes:
        as_extracts: For each extract, SQL with `{table}` placeholders returning its loaded records.
        views: SQL for each persistent catalog view, over the tables in `{namespace}`.
    """

    name: str
    tables: Sequence[ModelTable]
    as_extracts: Mapping[str, str]
    views: Mapping[str, str] = field(default_factory=dict)


def extract_source(name: str, *columns: str) -> Callable[[Registry], DataFrame]:
    """Return a source that reads an extract's key and `columns`, or all columns by default."""
    return lambda registry: registry.records(name, *(columns or "*"))


def extract_source_in_place(
    name: str, *columns: str
) -> Callable[[Registry], DataFrame]:
    """Like `extract_source`, for a table that is validated `in_place`."""
    return lambda registry: registry.records_in_place(name, *(columns or "*"))


def usual_id(key: Iterable[str]) -> str:
    """Return SQL for a key's default id, a hash of at least 2^62. Collisions are possible."""
    return f"(shiftrightunsigned(xxhash64({', '.join(key)}), 2) + {1 << 62}L)"


def stage_common_references(
    registry: Registry, models: Sequence[Model]
) -> dict[_Referrers, DataFrame]:
    """Stage the distinct foreign key values that every model looks up in its own parent tables."""
    first, *others = (
        _group_referrers_by_lookup(model.tables).values() for model in models
    )
    common = [
        referrers for referrers in first if all(referrers in other for other in others)
    ]

    def stage_distinct_keys(referrers: _Referrers) -> DataFrame:
        return stage(_referenced_keys(registry, referrers).distinct())

    return dict(
        zip(common, run_concurrently(registry.spark, stage_distinct_keys, common))
    )


def rebuild(
    registry: Registry,
    model: Model,
    namespace: str,
    output_dir: str | None = None,
    references: Mapping[_Referrers, DataFrame] | None = None,
) -> DataFrame:
    """Drop, re-create and load a model's tables; return loaded and rejected row counts per table.

    The namespace also gets a `refused_rows` table, with each rejected row as JSON and its reason.
    The namespace directory records the latest complete load, so it can also be queried directly.
    Models built from the same registry can share the result of `stage_common_references`.
    """
    spark = registry.spark
    namespace_dir = f"{output_dir or get_scratch_dir(spark)}/{namespace}"
    namespace_dir = FileSystemClient(spark, namespace_dir).qualified(namespace_dir)
    load_dir = f"{namespace_dir}/load-{uuid.uuid4().hex}"

    for name in (*(table.name for table in model.tables), REJECTED_ROWS):
        _require_external(spark, f"{namespace}.{name}")
    with scratch_scope(spark):
        loaded = _load_tables(registry, model.tables, load_dir, references or {})
    rejected_paths = (
        f"{load_dir}/{table.name}/verdict=refused" for table in model.tables
    )
    rejected_df = spark.read.schema(_REJECTED_SCHEMA).parquet(*rejected_paths)
    table_writer(rejected_df).parquet(f"{load_dir}/{REJECTED_ROWS}")

    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :home",
        args={"namespace": namespace, "home": namespace_dir},
    )

    def publish(table: ModelTable) -> None:
        catalog_schema = loaded[table.name].drop(*table.link_columns).schema
        _register_table(
            spark,
            f"{namespace}.{table.name}",
            catalog_schema,
            f"{load_dir}/{table.name}/verdict=loaded",
        )

    run_concurrently(spark, publish, model.tables)
    _register_table(
        spark,
        f"{namespace}.{REJECTED_ROWS}",
        rejected_df.schema,
        f"{load_dir}/{REJECTED_ROWS}",
    )
    for name, sql in model.views.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{name} AS {sql.format(namespace=namespace)}"
        )
    store = VersionedStore(spark, namespace_dir)
    store.notes = {
        MODEL_NAME: model.name,
        LOAD_DIR: load_dir.removeprefix(f"{namespace_dir}/"),
        SCHEMAS: {name: df.schema.toDDL() for name, df in loaded.items()},
    }
    store.commit()
    return _summarise_load(spark, namespace, [table.name for table in model.tables])


def _load_tables(
    registry: Registry,
    model_tables: Sequence[ModelTable],
    load_dir: str,
    references: Mapping[_Referrers, DataFrame],
) -> dict[str, DataFrame]:
    """Load the tables concurrently, each as soon as its parents are loaded."""
    spark = registry.spark
    tables_by_name = {table.name: table for table in model_tables}
    sources: dict[str, tuple[DataFrame, dict[str, DataFrame]]] = {}
    loaded: dict[str, DataFrame] = {}
    referrers_by_lookup = _group_referrers_by_lookup(model_tables)
    exception_keys: dict[_ParentLookup, DataFrame] = {}

    def prepare_source(name: str) -> None:
        table = tables_by_name[name]
        source = table.source(registry, *(loaded[upstream] for upstream in table.after))
        sources[name] = source, {
            flag: find_keys(registry) for flag, find_keys in table.flags.items()
        }

    def run_lookup(lookup: _ParentLookup) -> None:
        referrers = referrers_by_lookup[lookup]
        child_keys = (
            references[referrers]
            if referrers in references
            else _referenced_keys(registry, referrers)
        )
        exception_keys[lookup] = _odd_keys(child_keys, loaded[lookup.table], lookup)

    def load_table(name: str) -> None:
        table = tables_by_name[name]
        extract_args = (
            (registry.rows(table.keys_from), exception_keys) if table.keys_from else ()
        )
        validated_df = _validate_rows(table, *sources[name], loaded, *extract_args)
        table_writer(validated_df).partitionBy("verdict").parquet(f"{load_dir}/{name}")
        for verdict in ("loaded", "refused"):
            FileSystemClient(spark, load_dir).make_folder(
                f"{load_dir}/{name}/verdict={verdict}"
            )
        schema = validated_df.drop("table_name", "reason", "record", "verdict").schema
        loaded[name] = spark.read.schema(schema).parquet(
            f"{load_dir}/{name}/verdict=loaded"
        )

    dependencies = {
        (prepare_source, t.name): [(load_table, upstream) for upstream in t.after]
        for t in model_tables
    }
    dependencies |= {
        (run_lookup, lookup): [(load_table, lookup.table)]
        for lookup in referrers_by_lookup
    }
    for table in model_tables:
        parent_steps = (
            (
                (run_lookup, parent.lookup)
                if table.keys_from
                else (load_table, parent.table)
            )
            for parent in table.parents.values()
        )
        dependencies[load_table, table.name] = [
            (prepare_source, table.name),
            *parent_steps,
        ]
    run_in_dependency_order(spark, lambda step: call(*step), dependencies)
    return loaded


def _validate_rows(
    table: ModelTable,
    source: DataFrame,
    flagged_keys: Mapping[str, DataFrame],
    loaded: Mapping[str, DataFrame],
    raw_df: DataFrame | None = None,
    exception_keys: Mapping[_ParentLookup, DataFrame] | None = None,
) -> DataFrame:
    """Validate the source rows and return the table's columns with a `verdict` and `reason`.

    `exception_keys` holds any precomputed `_odd_keys` results for a table validated in place.
    """
    violations = {
        "missing_value": any_null(*table.required),
        "too_long": " OR ".join(
            f"length({name}) > {width}" for name, width in table.widths.items()
        ),
        **{name: f"NOT ({condition})" for name, condition in table.checks.items()},
        "not_unique": " OR ".join(
            f"n_sharing_{n} > 1" for n in range(len(table.unique))
        ),
    }
    for role, parent in table.parents.items():
        is_exempt = any_null(*parent.on) if parent.optional else "false"
        violations[f"{role}_not_loaded"] = f"has_{role} IS NULL AND NOT ({is_exempt})"

    reason = first_violation(
        **{name: condition for name, condition in violations.items() if condition}
    )
    record_columns = ", ".join(
        name for name in source.columns if not name.startswith("_")
    )
    key_source_df = source if raw_df is None else raw_df
    joined_df = _join_lookups(
        table, source, flagged_keys, loaded, key_source_df, exception_keys
    )
    return joined_df.withColumn("reason", reason).selectExpr(
        *table.columns,
        *table.link_columns,
        f"if(reason IS NULL, NULL, '{table.name}') AS table_name",
        "reason",
        f"if(reason IS NULL, NULL, to_json(struct({record_columns}))) AS record",
        "if(reason IS NULL, 'loaded', 'refused') AS verdict",
    )


def _join_lookups(
    table: ModelTable,
    source: DataFrame,
    flagged_keys: Mapping[str, DataFrame],
    loaded: Mapping[str, DataFrame],
    key_source_df: DataFrame,
    exception_keys: Mapping[_ParentLookup, DataFrame] | None,
) -> DataFrame:
    """Add `has_<role>`, the parent columns, `n_sharing_<n>` and the flag columns to the source."""
    parent_lookups, columns_with_defaults = [], {}
    for role, parent in table.parents.items():
        keys = list(parent.on)
        has_parent = f"has_{role}"
        is_exception = f"has_odd_{role}"
        aliases = (
            f"{parent_col} AS {child_col}"
            for child_col, parent_col in (parent.on | parent.takes).items()
        )
        lookup_df = loaded[parent.table].selectExpr(*aliases, f"true AS {has_parent}")
        if table.in_place:
            defaults = {has_parent: "true"} | dict.fromkeys(
                parent.takes, _default_id_sql(lookup_df, keys)
            )
            for name, sql in defaults.items():
                columns_with_defaults[name] = F.expr(
                    f"if({is_exception} OR {any_null(*keys)}, {name}, {sql})"
                )
            if exception_keys is None:
                lookup_df = _odd_keys(
                    key_source_df.select(*keys), loaded[parent.table], parent.lookup
                )
            else:
                lookup_df = exception_keys[parent.lookup]
            lookup_df = lookup_df.toDF(*keys, is_exception, *defaults)
        parent_lookups.append((lookup_df, keys))
    source_lookups = []
    for n, columns in enumerate(table.unique):
        candidates_df = (
            may_repeat(source, columns, among=key_source_df)
            if table.in_place
            else source
        )
        duplicates_df = find_duplicate_values(candidates_df, columns)
        source_lookups.append(
            (duplicates_df.toDF(*columns, f"n_sharing_{n}"), list(columns))
        )
    for flag, keys in flagged_keys.items():
        source_lookups.append(
            (per_key(keys, keys.columns).withColumn(flag, F.lit(True)), keys.columns)
        )

    if not table.in_place:
        lookups = [*parent_lookups, *source_lookups]
        return reduce(lambda df, lookup: df.join(*lookup, "left"), lookups, source)
    staged_lookups = run_concurrently(
        source.sparkSession, lambda pair: (stage(pair[0]), pair[1]), source_lookups
    )
    return sparse_left_join(source, [*parent_lookups, *staged_lookups]).withColumns(
        columns_with_defaults
    )


def _group_referrers_by_lookup(
    model_tables: Sequence[ModelTable],
) -> dict[_ParentLookup, _Referrers]:
    """Group the foreign keys of the tables that set `keys_from` by the parent lookup they share."""
    referrers: dict[_ParentLookup, _Referrers] = defaultdict(tuple)
    for table in (table for table in model_tables if table.keys_from):
        for parent in table.parents.values():
            referrers[parent.lookup] += ((table.keys_from, tuple(parent.on)),)
    return dict(referrers)


def _referenced_keys(registry: Registry, referrers: _Referrers) -> DataFrame:
    """Return the foreign key values of all referrers, scanning each extract once."""
    keys_by_extract = defaultdict(list)
    for name, columns in referrers:
        keys_by_extract[name].append(", ".join(columns))
    return union_all(
        registry.rows(name).selectExpr(f"stack({len(keys)}, {', '.join(keys)})")
        for name, keys in keys_by_extract.items()
    )


def _odd_keys(asked: DataFrame, parents: DataFrame, lookup: _ParentLookup) -> DataFrame:
    """Stage the keys in `asked` whose parent is missing or has values other than its `usual_id`.

    The output columns are the key, a marker that is always true, a flag that is true if the parent
    exists, and the parent's values.
    """
    default_id = _default_id_sql(parents, lookup.keys)
    is_default = " AND ".join(
        ["true", *(f"{name} <=> {default_id}" for name in lookup.values)]
    )
    parent_keys_df = parents.selectExpr(
        *lookup.keys,
        *(f"if({is_default}, NULL, {name}) AS {name}" for name in lookup.values),
        f"{is_default} AS _is_usual",
    )
    child_keys_df = (
        asked.toDF(*lookup.keys).dropna().withColumn("_is_asked", F.lit(True))
    )
    merged_df = (
        union_all([child_keys_df, parent_keys_df])
        .groupBy(*lookup.keys)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("_is_asked", "_is_usual", *lookup.values)
            )
        )
    )
    exceptions_df = merged_df.filter("_is_asked AND _is_usual IS NOT TRUE")
    result_columns = ("_is_asked", "NOT _is_usual AS _has_parent", *lookup.values)
    return stage(exceptions_df.selectExpr(*lookup.keys, *result_columns))


def _default_id_sql(parents: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for the `usual_id` of a key, after casting it to its types in `parents`."""
    return usual_id(
        f"CAST({name} AS {dtype})" for name, dtype in parents.select(*keys).dtypes
    )


def _require_external(spark: SparkSession, name: str) -> None:
    """Raise if the table exists and is not external.

    Dropping a managed table would delete its files, and a rebuild never creates one.
    """
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} was not made by a rebuild; drop it or choose another namespace"
        )


def _register_table(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def _summarise_load(
    spark: SparkSession, namespace: str, names: Sequence[str]
) -> DataFrame:
    """Count loaded and rejected rows per table from the catalog, including empty tables."""
    status_dfs = [
        spark.range(1).select(F.explode(F.lit(names)).alias("table_name")),
        spark.table(f"{namespace}.{REJECTED_ROWS}").selectExpr(
            "table_name", "false AS is_loaded"
        ),
        *(
            spark.table(f"{namespace}.{name}").selectExpr(
                f"'{name}' AS table_name", "true AS is_loaded"
            )
            for name in names
        ),
    ]
    count_exprs = (
        "count_if(is_loaded) AS n_loaded",
        "count_if(NOT is_loaded) AS n_refused",
    )
    return union_all(status_dfs).groupBy("table_name").agg(*map(F.expr, count_exprs))
