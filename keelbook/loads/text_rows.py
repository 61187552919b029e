"""Load rows given as arrays of column names and string values. Whitespace is never trimmed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.functions.conversion import get_conversion_error, convert
from keelbook.functions.rules import any_null, first_violation
from keelbook.operators.joins import flag_stored, union_all
from keelbook.operators.presence import validate_by_existence
from keelbook.session import run_concurrently
from keelbook.sources.ledger import Delta, Ledger
from keelbook.sources.registry import Registry
from keelbook.sources.schema import (
    BOAT_KEY,
    BOATS,
    CREW,
    LOAD_ROWS,
    LOCATIONS,
    TABLES,
    Field,
    Table,
)
from keelbook.sources.workspace import stage

TARGETS = (BOATS, LOCATIONS, CREW)

LOAD_LOG = "load_outcomes"
REJECTED_ROWS = "refused_load_rows"
INVALID_BOATS = "unusable_boat_rows"

_LENGTHS_MATCH_SQL = "(array_size(column_names) = array_size(column_values)) IS TRUE"


def find_domain_violations(load_rows: DataFrame) -> DataFrame:
    """Return the position of each value that violates its column's type, precision or width."""
    conversion_errors = (
        F.when(
            F.expr(
                f"target_table = '{table.name}' AND column_name = '{field.stored_name}'"
            ),
            get_conversion_error("text", field.type, field.width),
        )
        for table in TARGETS
        for field in table.fields
    )
    return (
        load_rows.filter(_LENGTHS_MATCH_SQL)
        .selectExpr("*", "posexplode(column_names) AS (place, column_name)")
        .selectExpr("*", "column_values[place] AS text", "place + 1 AS value_no")
        .select(
            "load_id",
            "value_no",
            "column_name",
            F.coalesce(*conversion_errors).alias("problem"),
        )
        .filter("problem IS NOT NULL")
        .distinct()
    )


def parse(load_rows: DataFrame, table: Table) -> DataFrame:
    """Parse the rows targeting `table` into typed columns, with a `reason` for invalid rows."""
    known_columns = f"array({', '.join(map(repr, table.stored_columns))})"
    has_invalid_name = (
        f"size(array_intersect(column_names, {known_columns})) != size(column_names)"
    )
    cast_failures = [
        f"(text_{name} IS NOT NULL AND {name} IS NULL)" for name in table.columns
    ]
    reason = first_violation(
        bad_shape=f"NOT {_LENGTHS_MATCH_SQL} OR {has_invalid_name}",
        bad_value=" OR ".join([*cast_failures, table.too_long(*table.widths)]),
        missing_value=any_null(
            *(field.name for field in table.fields if field.required)
        ),
        check_failed=f"NOT ({' AND '.join(table.checks.values()) or 'true'})",
    )
    return (
        load_rows.filter(F.col("target_table") == table.name)
        .selectExpr(
            "*",
            *(
                f"{_raw_value_sql(field)} AS text_{field.name}"
                for field in table.fields
            ),
        )
        .withColumns({f.name: convert(f"text_{f.name}", f.type) for f in table.fields})
        .select(*LOAD_ROWS.columns, *table.columns, reason.alias("reason"))
    )


def check_foreign_keys(
    parsed_df: DataFrame, table: Table, registry: Registry
) -> DataFrame:
    """Reject staged rows that have an unmatched foreign key, with reason `unknown_parent`."""
    df = parsed_df
    for name, foreign_key in table.foreign_keys.items():
        parent = TABLES[foreign_key.parent]
        parent_keys_df = (
            registry.rows(parent.name).select(*parent.key).toDF(*foreign_key.columns)
        )
        df = flag_stored(
            df, parent_keys_df, foreign_key.columns, f"has_{name}", keys_from=parsed_df
        )
    violation = first_violation(
        unknown_parent=" OR ".join(f"NOT has_{n}" for n in table.foreign_keys)
    )
    return df.withColumn("reason", F.coalesce("reason", violation)).select(
        *parsed_df.columns
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows in their raw input form, with the rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(
        *LOAD_ROWS.columns, "reason"
    )


def append(ledger: Ledger) -> DataFrame:
    """Insert unprocessed rows, as if sequentially in `load_id` order, and return the load log."""
    registry = ledger.current()
    pending_df = ledger.unlogged(
        registry.records("load_rows", "*"), LOAD_LOG, "load_id"
    )

    def validate_inserts(table: Table) -> DataFrame:
        checked_df = check_foreign_keys(
            stage(parse(pending_df, table)), table, registry
        )
        inserts_df = checked_df.withColumns(
            {"adds": F.lit(True), "objection": first_violation()}
        )
        return validate_by_existence(
            inserts_df, registry.rows(table.name), table.key, "load_id"
        )

    table_names = [table.name for table in TARGETS]
    validated_dfs = ledger.while_copying(
        table_names, lambda: run_concurrently(registry.spark, validate_inserts, TARGETS)
    )
    validated_by_table = dict(zip(table_names, validated_dfs))
    has_target = F.col("target_table").isin(*validated_by_table).eqNullSafe(True)
    unknown_target_df = pending_df.filter(~has_target).withColumn(
        "reason", F.lit("bad_shape")
    )
    outcomes_df = union_all(
        df.select(*unknown_target_df.columns)
        for df in (*validated_by_table.values(), unknown_target_df)
    )
    ledger.commit(
        {
            name: Delta(df.filter("reason IS NULL"))
            for name, df in validated_by_table.items()
        },
        {
            LOAD_LOG: outcomes_df.select("load_id", "target_table", "reason"),
            REJECTED_ROWS: get_rejected_rows(outcomes_df),
        },
    )
    return ledger.store.read(LOAD_LOG)


def merge_boats(ledger: Ledger) -> DataFrame:
    """Upsert the latest valid row for each boat and return all boats with a `merge_result`."""
    registry = ledger.current()
    validated_df = check_foreign_keys(
        stage(parse(registry.rows("load_rows"), BOATS)), BOATS, registry
    )
    values_sql = (
        f"struct({', '.join(name for name in BOATS.columns if name not in BOAT_KEY)})"
    )
    valid_df = validated_df.filter("reason IS NULL")
    source_df = valid_df.groupBy(*BOAT_KEY).agg(
        F.expr(f"max_by({values_sql}, load_id) AS sent")
    )
    target_df = registry.records("boats", "*").selectExpr(
        *BOAT_KEY, f"{values_sql} AS stored"
    )
    merge_result = first_violation(
        inserted="stored IS NULL", updated="sent != stored", unchanged="true"
    )
    merged_df = stage(
        target_df.join(source_df, list(BOAT_KEY), "full")
        .withColumns(
            {"boat": F.coalesce("sent", "stored"), "merge_result": merge_result}
        )
        .select(*BOAT_KEY, "boat.*", "merge_result")
    )
    invalid_df = ledger.unlogged(
        get_rejected_rows(validated_df).distinct(), INVALID_BOATS, "load_id"
    )
    updated_keys_df = merged_df.filter("merge_result = 'updated'").select(*BOAT_KEY)
    delta = Delta(
        merged_df.filter("merge_result != 'unchanged'"), removed=[updated_keys_df]
    )
    ledger.commit({"boats": delta}, {INVALID_BOATS: invalid_df})
    return merged_df


def _raw_value_sql(field: Field) -> str:
    """Return SQL for a column's raw string. Omitted columns get the default; nulls stay null."""
    position = f"int(array_position(column_names, '{field.stored_name}'))"
    default = "NULL" if field.default is None else f"'{field.default}'"
    return f"if({position} > 0, get(column_values, {position} - 1), {default})"
