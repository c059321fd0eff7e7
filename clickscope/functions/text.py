"""Text forms of values (for crossed keys and dictionaries) and tag tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode letters, digits and '_', runs of two or more: one tag token.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def value_text(c: str, dtype: T.DataType, null_text: str | None = "-1") -> Column:
    """A value as text: strings as they are, integers in decimal, whole doubles as '19.0'.

    Whole doubles go through a 64-bit integer and others through a decimal if
    need be, so all keep plain digits instead of scientific notation.
    A null becomes ``null_text`` ('-1', or '-1.0' for doubles), or stays null
    when ``null_text`` is None.
    """
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        whole = (col == F.floor(col)) & (F.abs(col) < F.lit(9.0e18))
        short = col.cast("string")
        plain = F.rtrim(F.coalesce(short.try_cast("decimal(38,18)").cast("string"), short), F.lit("0"))
        text = (F.when(whole, F.concat(col.cast("bigint").cast("string"), F.lit(".0")))
                .when(short.contains("E"), plain).otherwise(short))
        fill = None if null_text is None else (null_text + ".0" if "." not in null_text else null_text)
    elif isinstance(dtype, T.BooleanType):
        text = col.cast("int").cast("string")
        fill = null_text
    else:
        text = col.cast("string")
        fill = null_text
    return text if fill is None else F.coalesce(text, F.lit(fill))


def digest(text: Column) -> Column:
    """A text, or its MD5 if that is shorter: equal for equal texts, and cheap to shuffle."""
    return F.when(F.length(text) > 32, F.md5(text)).otherwise(text)


def tokens(text) -> Column:
    """Lower-cased tag tokens of a text; null gives null (no tokens)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)
