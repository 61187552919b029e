"""String cleaning and formatting."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property, and the separators U+001C to U+001F.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(c) for first, last in _WHITE_SPACE_RANGES for c in range(first, last + 1)
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Trim a form field and replace null with an empty string, as the application does."""
    return F.coalesce(strip(text), F.lit(""))


def equals_ignore_case(column: str, word: str) -> str:
    """Return a SQL predicate comparing the trimmed column to `word`, ignoring case.

    `word` must contain only ASCII letters. Unlike a comparison using `lower`, this avoids loading
    the Unicode case tables on each executor.
    """
    whitespace = "".join(
        rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in _WHITE_SPACE_RANGES
    )
    return rf"({column} RLIKE r'\A[{whitespace}]*+(?i:{word})[{whitespace}]*+\z')"


def fill(template: str) -> Column:
    """Interpolate each `{column}` placeholder in a template; null if any value is null."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if column:
            parts.append(F.expr(f"string({column})"))
    return F.concat(*parts)
