"""Column expressions over the words of a text.

A word is a run of characters other than the six ASCII white-space ones. Null
texts read as empty ones and have no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of a text in order.

    Splitting at one plain character is much faster than at a pattern, so the
    other white space is first replaced with spaces.
    """
    text = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.filter(F.split(text, " "), lambda word: word != "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\t-\r ]+")), F.lit(0)).cast("long")


def chance(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) fixed by the seed and the keys."""
    return F.xxhash64(F.lit(seed), *keys).bitwiseAND(F.lit(2 ** 53 - 1)) / F.lit(float(2 ** 53))


def few_texts(texts: DataFrame, text_col: str, most: int, most_bytes: int) -> DataFrame:
    """At most `most` different texts of up to `most_bytes` each, those with the
    lowest hashes, as a table of this one column.

    Sorting alone would have every task send on `most` whole texts. A count of the
    different texts first tells which hashes can be among the lowest, so all tasks
    together send few more than asked for, however many rows or copies there are.
    """
    texts = texts.select(text_col).where(F.octet_length(text_col) <= most_bytes)
    low = chance(0, F.col(text_col))
    different = texts.select(F.approx_count_distinct(low)).first()[0]
    return texts.where(low <= 2 * most / max(different, 1)).distinct().orderBy(low, text_col).limit(most)
