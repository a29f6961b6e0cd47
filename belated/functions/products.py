"""Product-key and product-id expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from belated.constants import TOKEN_SEPARATOR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(sep: str) -> str:
    # Java regex literal quoting, so any separator text is taken as-is.
    return "\\Q" + sep + "\\E"


def distinct_tokens(value: str | Column, sep: str = TOKEN_SEPARATOR) -> Column:
    """The distinct product ids inside one property value.

    Splits on ``sep`` the way Java's ``String.split`` does: trailing empty
    tokens are dropped (``'a^'`` gives ``a``, ``'^'`` gives nothing), while
    leading and interior empty tokens are the id ``''`` and ``''`` itself
    gives ``''``.  Case-sensitive, no trimming; a null value gives null.
    """
    v = _col(value)
    q = _quoted(sep)
    if len(sep) == 1:
        # One-character separator: trimming it from the right is exactly "drop trailing empty tokens".
        stripped = F.rtrim(v, F.lit(sep))
        only_separators = (stripped == F.lit("")) & (v != F.lit(""))
    else:
        stripped = F.regexp_replace(v, "(?:" + q + ")+\\z", "")
        only_separators = v.rlike("\\A(?:" + q + ")+\\z")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.split(stripped, q)))


def feature_name(key: str | Column) -> Column:
    """The feature a product key belongs to: its text before the first ``_``, lower-cased."""
    return F.lower(F.split_part(_col(key), F.lit("_"), F.lit(1)))


def sku_or_item(key: str | Column) -> Column:
    """``'sku'`` when the key's second ``_``-part is exactly ``sku``, otherwise ``'item'``."""
    return F.when(F.split_part(_col(key), F.lit("_"), F.lit(2)) == F.lit("sku"), F.lit("sku")).otherwise(
        F.lit("item"))


def product_id(value: str | Column) -> Column:
    """Product ids report in upper case, so ids differing only in case merge."""
    return F.upper(_col(value))
