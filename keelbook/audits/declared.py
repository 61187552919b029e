"""Audits of the constraints declared in `keelbook.sources.schema`, across all extracts.

Each violation has a `table_name`, a `rule` and a `row_key` (the record's key encoded as a string).
Where possible, deduplication runs after filtering so that only violating rows are shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelbook.functions.keys import encode_key
from keelbook.functions.rules import all_violations, any_null
from keelbook.operators.joins import matching, find_duplicate_values, union_all
from keelbook.operators.sparse import sparse_anti_join, may_repeat, repeated_values
from keelbook.session import run_concurrently
from keelbook.sources.registry import Registry
from keelbook.sources.schema import (
    BOATS,
    CERTIFICATES,
    EXTRACTS,
    RESERVATION_KEY,
    RESERVATIONS,
    TABLES,
    TRIPS,
    Table,
)
from keelbook.sources.workspace import stage

_LIMITED_COUNTRIES = "array_compact(array_distinct(valid_for).country_name)"
_MODEL_CHECKS = {
    "boat_classes": {"short_class_name": "length(class_name) > 30"},
    "certificates": {
        "one_limit_per_country": f"{_LIMITED_COUNTRIES} != array_distinct({_LIMITED_COUNTRIES})",
        "short_country_names": "exists(valid_for, entry -> length(entry.country_name) > 70)",
        "named_waters": "exists(valid_in, code -> code IS NULL)",
    },
    "trips": {"named_waters": "exists(crosses, code -> code IS NULL)"},
}
MODEL_RULES = {"boats": ["one_boat_per_cni"], **_MODEL_CHECKS}


def find_duplicate_keys(registry: Registry) -> DataFrame:
    """Find duplicate primary keys and their row count `n_rows`, including exact duplicate rows."""

    def find_table_duplicates(table: Table) -> DataFrame:
        rows = registry.rows(table.name)
        # Skip the hash prefilter for single-column keys, which are barely larger than their hash.
        candidates = may_repeat(rows, table.key) if len(table.key) > 1 else rows
        return repeated_values(candidates, table.key).select(
            *_build_violation_columns(table), "n_rows"
        )

    tables_to_check = (table for table in EXTRACTS if table.has_copies)
    return union_all(
        run_concurrently(registry.spark, find_table_duplicates, tables_to_check)
    )


def shared_second_keys(registry: Registry) -> DataFrame:
    """Find all records that violate a unique constraint, with `n_sharing`. Nulls are ignored."""
    violation_dfs = []
    for table in EXTRACTS:
        for rule, columns in table.second_keys.items():
            records = registry.rows(table.name).select(
                *dict.fromkeys((*table.key, *columns))
            )
            if table.has_copies:
                records = may_repeat(records, columns).distinct()
            duplicates = records.join(
                find_duplicate_values(records, columns), list(columns)
            )
            violation_dfs.append(
                duplicates.select(
                    *_build_violation_columns(table, F.lit(rule)), "n_sharing"
                )
            )
    return union_all(violation_dfs)


def missing_values(registry: Registry) -> DataFrame:
    """Find nulls in required columns, using the column name as the rule name."""
    return union_all(
        _find_check_violations(registry, table, missing_value_faults(table))
        for table in EXTRACTS
    )


def failed_checks(registry: Registry) -> DataFrame:
    """Find values that violate a check constraint or a column length limit. Nulls pass both."""
    return union_all(
        _find_check_violations(registry, table, check_faults(table))
        for table in EXTRACTS
    )


def orphans(registry: Registry) -> DataFrame:
    """Find records whose foreign key has no parent row. Keys that contain a null are ignored.

    For each parent table, the distinct missing keys are computed first and then joined back to the
    records of all child tables in a single join. The child records are not shuffled if the missing
    keys are small enough to broadcast. The three static tables are unioned into one parent.
    """
    parent_names = {
        key.parent for table in EXTRACTS for key in table.foreign_keys.values()
    }
    static_tables = [table for table in EXTRACTS if not table.has_copies]
    parent_groups = (
        [table] for table in EXTRACTS if table.has_copies and table.name in parent_names
    )
    orphan_dfs = run_concurrently(
        registry.spark,
        partial(_find_orphan_records, registry),
        (static_tables, *parent_groups),
    )
    return union_all(orphan_dfs).distinct()


def missing_participation(registry: Registry) -> DataFrame:
    """Find reservations without crew, certificates without a country, trips without a crossing."""
    without_crew = sparse_anti_join(
        registry.rows("reservations"), registry.rows("crew"), RESERVATION_KEY
    )
    has_no_entry = "exists({}, entry -> entry IS NOT NULL) IS NOT TRUE".format
    return union_all(
        [
            without_crew.select(
                *_build_violation_columns(RESERVATIONS, F.lit("has_crew"))
            ).distinct(),
            _find_check_violations(
                registry, CERTIFICATES, {"has_scope": has_no_entry("valid_for")}
            ),
            _find_check_violations(
                registry, TRIPS, {"has_crossing": has_no_entry("crosses")}
            ),
        ]
    )


def model_faults(registry: Registry) -> DataFrame:
    """Find violations of `MODEL_RULES`, which a rebuild enforces but the extracts do not declare."""
    boats = registry.records("boats")
    duplicate_cni_boats = matching(
        boats, find_duplicate_values(boats, ["cni"]), ["cni"]
    )
    return union_all(
        [
            duplicate_cni_boats.select(
                *_build_violation_columns(BOATS, F.lit("one_boat_per_cni"))
            ),
            *(
                _find_check_violations(registry, TABLES[name], conditions)
                for name, conditions in _MODEL_CHECKS.items()
            ),
        ]
    )


def missing_value_faults(table: Table) -> dict[str, str]:
    """Map rule names to SQL conditions that are true when a required value is null."""
    conditions = {f.stored_name: any_null(f.name) for f in table.fields if f.required}
    if table is CERTIFICATES:
        has_null_field = any_null("entry.country_name", "entry.max_length")
        conditions["valid_for"] = f"exists(valid_for, entry -> {has_null_field})"
    return conditions


def check_faults(table: Table) -> dict[str, str]:
    """Map rule names to SQL conditions that are true when a check or length limit is violated."""
    return {
        **{rule: f"NOT ({condition})" for rule, condition in table.checks.items()},
        **{
            f"too_long_{f.stored_name}": table.too_long(f.name)
            for f in table.fields
            if f.width
        },
    }


def _build_violation_columns(table: Table, rule: Column | None = None) -> list[Column]:
    """Build the columns that identify a violation: `table_name`, optional `rule` and `row_key`."""
    rule_columns = [] if rule is None else [rule.alias("rule")]
    row_key = encode_key(*table.key).alias("row_key")
    return [F.expr(f"'{table.name}' AS table_name"), *rule_columns, row_key]


def _find_check_violations(
    registry: Registry, table: Table, conditions: Mapping[str, str]
) -> DataFrame:
    """Return one row per record and violated rule, using a single table scan."""
    invalid_rows = registry.rows(table.name).filter(" OR ".join(conditions.values()))
    return invalid_rows.select(
        *_build_violation_columns(table, F.explode(all_violations(**conditions)))
    ).distinct()


def _find_orphan_records(registry: Registry, parents: Sequence[Table]) -> DataFrame:
    """Find foreign key violations against a group of parent tables with the same key types.

    Record keys stay in their original columns and are only encoded as strings for violating rows.
    """
    parent_names = [parent.name for parent in parents]
    parent_key_dfs = [
        registry.rows(p.name).selectExpr(*_build_parent_key_exprs(i, p.key))
        for i, p in enumerate(parents)
    ]
    reference_dfs, row_keys = [], []
    for table in EXTRACTS:
        if foreign_keys := {
            rule: fk
            for rule, fk in table.foreign_keys.items()
            if fk.parent in parent_names
        }:
            row_keys.append(
                F.when(F.col("table_name") == table.name, encode_key(*table.key))
            )
        for rule, fk in foreign_keys.items():
            source_exprs = (
                f"'{table.name}' AS table_name",
                f"'{rule}' AS rule",
                *table.key,
            )
            fk_exprs = [f"explode({fk.columns[0]})"] if fk.in_list else fk.columns
            join_key_exprs = _build_parent_key_exprs(
                parent_names.index(fk.parent), fk_exprs
            )
            reference_dfs.append(
                registry.rows(table.name).selectExpr(*source_exprs, *join_key_exprs)
            )
    references = union_all(reference_dfs)
    missing_keys = stage(_find_unmatched_keys(references, union_all(parent_key_dfs)))
    orphan_records = references.join(missing_keys, missing_keys.columns)
    return orphan_records.select(
        "table_name", "rule", F.coalesce(*row_keys).alias("row_key")
    )


def _build_parent_key_exprs(parent_index: int, key_exprs: Sequence[str]) -> list[str]:
    """Build SQL expressions for the join key that identifies a row in a union of parent tables."""
    return [
        f"{parent_index} AS parent",
        *(f"{expr} AS link_{i}" for i, expr in enumerate(key_exprs)),
    ]


def _find_unmatched_keys(references: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Find referenced keys that are missing from `parent_keys`, ignoring keys with a null.

    Partial aggregation means that each task shuffles a given key only once.
    """
    key_columns = parent_keys.columns
    referenced_keys = references.filter(f"NOT ({any_null(*key_columns)})").selectExpr(
        *key_columns, "false AS is_known"
    )
    grouped = referenced_keys.union(
        parent_keys.selectExpr(*key_columns, "true")
    ).groupBy(*key_columns)
    return (
        grouped.agg(F.expr("bool_or(is_known) AS is_known"))
        .filter("NOT is_known")
        .select(*key_columns)
    )
