"""Column expressions that derive a sailor's type and name from the sailors table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelbook.functions.text import fill

IS_JUNIOR = "(array_contains(subtypes, 'Junior') IS TRUE)"
IS_SENIOR = "(array_contains(subtypes, 'Senior') IS TRUE)"
NO_TYPE = "\N{EM DASH}"


def sailor_type() -> Column:
    """Return Junior, Senior or a dash if neither. Junior takes precedence if both are recorded."""
    return F.expr(
        f"CASE WHEN {IS_JUNIOR} THEN 'Junior' WHEN {IS_SENIOR} THEN 'Senior' ELSE '{NO_TYPE}' END"
    )


def full_name() -> Column:
    """Concatenate first name and surname; null if either is null."""
    return fill("{firstname} {surname}")


def name_sort_columns(email_column: str = "email") -> list[Column]:
    """Return the standard sort order for sailors: surname, first name, email, with nulls last."""
    return [
        F.asc_nulls_last(column) for column in ("surname", "firstname", email_column)
    ]
