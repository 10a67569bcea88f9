"""Scalar column expressions.

Every function returns a ``Column`` built from Spark's built-in functions so that it
compiles into whole-stage code generation and can be pushed through the optimizer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type words of attribute files that denote a numeric (double) column. Matching is exact:
# 'Real', 'numeric' or 'real ' are not numeric.
NUMERIC_TYPE_WORDS = ("real", "NUMERIC")

_TWO_TO_32 = 4294967296.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(*parts: Column | str) -> Column:
    """Repeatable uniform number in [0, 1) for a key.

    The parts are joined by ':' (a null part becomes the empty string), hashed with MD5,
    and the first 8 hex digits are read as an unsigned integer divided by 2**32. The value
    depends only on the key, never on partitioning or row order, so every split and
    sample built on it is reproducible and can be checked outside Spark.

    Literal strings are passed through ``F.lit``; pass column names as ``F.col``.
    """
    return F.conv(F.substring(_key_digits(*parts), 1, 8), 16, 10).cast("long") / F.lit(_TWO_TO_32)


def keyed_below(fraction: float, *parts: Column | str) -> Column:
    """``keyed_uniform(*parts) < fraction``, without turning the hash of each row into a number.

    Hex digits of equal length sort like the numbers they stand for.
    """
    limit = math.ceil(fraction * _TWO_TO_32)
    if not 0 < limit < _TWO_TO_32:
        return F.lit(limit > 0)
    return _key_digits(*parts) < F.lit(f"{limit:08x}")


def _key_digits(*parts: Column | str) -> Column:
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.md5(F.concat_ws(":", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))


def normalize_key(c: Column | str) -> Column:
    """Remove every single quote, so quoted track references join to plain track ids."""
    return F.regexp_replace(_col(c), "'", "")


def fixed_width_field(c: Column | str, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start + length - 1`` (1-based) of a string column."""
    return F.substring(_col(c), start, length)


def split_exact(c: Column | str, sep: str, parts: int) -> Column:
    """Split on a literal (multi-character) separator; null unless exactly ``parts`` pieces.

    Spark's ``split`` takes a regular expression, so the separator is quoted first.
    """
    pieces = F.split(_col(c), _quote_regex(sep), -1)
    return F.when(F.size(pieces) == parts, pieces)


def _quote_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)


def strip_enclosing_quotes(c: Column | str) -> Column:
    """Remove one pair of enclosing single or double quotes; leave other text unchanged."""
    return F.regexp_replace(_col(c), r"^(['\"])(.*)\1$", "$2")


def dataset_name(path: Column | str, suffix: str = "-v1.0.attributes.csv") -> Column:
    """Dataset name of an attribute file: base name, version suffix removed, '-' to '_'."""
    base = F.substring_index(_col(path), "/", -1)
    no_suffix = F.when(
        base.endswith(suffix), F.regexp_replace(base, _quote_regex(suffix) + "$", "")
    ).otherwise(base)
    return F.translate(no_suffix, "-", "_")


def map_type_word(c: Column | str) -> Column:
    """Spark type name for an attribute type word: 'double' for exact numeric words, else 'string'."""
    return F.when(_col(c).isin(*NUMERIC_TYPE_WORDS), F.lit("double")).otherwise(F.lit("string"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
