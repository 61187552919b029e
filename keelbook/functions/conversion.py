"""Strict conversion of submitted strings to typed values.

Spark's casts are too lenient for validation: they ignore whitespace and accept `1e2`, `yes` or a
bare year. Each string is therefore matched against a regex for its type before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex for the accepted format of each type.
TYPE_PATTERNS = {
    "boolean": "(?i)true|false",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "decimal": "[+-]?[0-9]+([.][0-9]+)?",
    "int": "[+-]?[0-9]+",
}


def convert(text: str, data_type: str) -> Column:
    """Cast a string to `data_type`, or null if invalid. Decimals round half away from zero."""
    if data_type == "string":
        return F.expr(text)
    return F.expr(
        f"if({_matches_type_pattern(text, data_type)}, try_cast({text} AS {data_type}), NULL)"
    )


def get_conversion_error(
    text: str, data_type: str, max_length: int | None = None
) -> Column:
    """Return the error code (`too_long`, `bad_type` or `overflow`), or null for a valid value."""
    if data_type == "string":
        return F.expr(f"if(length({text}) > {max_length or 'NULL'}, 'too_long', NULL)")
    cast_error = "bad_type" if data_type == "date" else "overflow"
    return F.expr(f"""CASE WHEN {text} IS NULL THEN NULL
                 WHEN NOT {_matches_type_pattern(text, data_type)} THEN 'bad_type'
                 WHEN try_cast({text} AS {data_type}) IS NULL THEN '{cast_error}'
            END""")


def _matches_type_pattern(text: str, data_type: str) -> str:
    pattern = TYPE_PATTERNS[data_type.partition("(")[0]]
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"
