"""Row-level validation. A rule is a SQL predicate that is true on violation; null counts as false."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_violation(**rules: str) -> Column:
    """Return the name of the first violated rule, or null if there is none."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return F.expr(f"CASE {cases} END" if rules else "string(NULL)")


def all_violations(**rules: str) -> Column:
    """Return an array of the names of all violated rules, in the order given."""
    names = ", ".join(
        f"if({condition}, '{name}', '')" for name, condition in rules.items()
    )
    return F.expr(f"array_remove(array({names}), '')")


def any_null(*columns: str) -> str:
    """Return a SQL predicate that is true if any of the columns is null."""
    return " OR ".join(f"{column} IS NULL" for column in columns)


def any_empty(*columns: str) -> str:
    """Return a SQL predicate that is true if any of the columns is an empty string."""
    return f"'' IN ({', '.join(columns)})"
