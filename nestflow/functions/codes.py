"""Base-62 short codes as plain Spark column expressions.

A code is the id written in base 62, most significant digit first and unpadded, over the alphabet
below. Ids of zero or less have no code and give the empty string; a NULL id gives NULL. The
expression stays inside whole-stage code generation: each digit is an exact integer division, a
modulo and a one-character ``substr``, and digits above the id's highest one are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The code alphabet: lower-case letters, then upper-case letters, then digits.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
BASE = len(ALPHABET)

# 62**10 is the largest power of 62 that fits in a signed 64-bit integer, so every bigint id has
# at most eleven digits.
_POWERS = [BASE**k for k in range(10, -1, -1)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base62_code(id_col: Column | str) -> Column:
    """The short code of a bigint id column; NULL stays NULL, ids <= 0 give ''."""
    ident = _col(id_col).cast("bigint")
    alphabet = F.lit(ALPHABET)
    digits = []
    for power in _POWERS:
        place = F.lit(power).cast("bigint")
        # `div` is exact bigint division; `/` would go through double and lose low digits.
        quotient = F.call_function("div", ident, place)
        position = (F.pmod(quotient, F.lit(BASE).cast("bigint")) + 1).cast("int")
        # concat_ws skips the NULLs of places above the id's highest digit.
        digits.append(F.when(ident >= place, alphabet.substr(position, F.lit(1))))
    return F.when(ident.isNotNull(), F.concat_ws("", *digits))


def add_short_codes(df: DataFrame, id_col: str = "id", out: str = "short_code") -> DataFrame:
    """Give every row of a table the base-62 code of its id."""
    return df.withColumn(out, base62_code(id_col))
