"""Text, number and flag expressions for raw feed fields.

Feeds send every field as text. These helpers turn that text into typed
values with built-in expressions only, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(21, 9)
SUM_MONEY = DecimalType(31, 9)

# A number is an optional sign, digits and an optional fraction; white
# space around it is ignored. Anything else, blank included, is not a number.
NUMBER_PATTERN = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"

# Default e-mail check used for addresses and contacts (ASCII only).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+$"

# Weekday names, Monday first, as stored in weekly schedules.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c: str | Column) -> Column:
    """Feed text with NULL read as ''. Nothing is trimmed."""
    return F.coalesce(col_of(c), F.lit(""))


def blank(c: str | Column) -> Column:
    """True for '' (callers pass text already normalised with `text`)."""
    return col_of(c) == F.lit("")


def to_decimal(c: str | Column, dtype: DecimalType = MONEY) -> Column:
    """Decimal value of number text, NULL when the text is not a number."""
    digits = F.regexp_extract(col_of(c), NUMBER_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.try_cast(dtype))


def _java_anchored(pattern: str) -> str:
    # Java's '$' also matches before a final line break; '\z' only at the end.
    return pattern[:-1] + r"\z" if pattern.endswith("$") else pattern


def email_is_valid(c: str | Column, pattern: str = EMAIL_PATTERN) -> Column:
    return F.coalesce(col_of(c).rlike(_java_anchored(pattern)), F.lit(False))


def flag_on(c: str | Column) -> Column:
    """Weekday flags: on only when the text is '1'."""
    return F.coalesce(col_of(c) == F.lit("1"), F.lit(False))


def before_first(c: str | Column, delimiter: str) -> Column:
    """Text before the first delimiter, all of it when there is none."""
    return F.substring_index(col_of(c), delimiter, 1)
