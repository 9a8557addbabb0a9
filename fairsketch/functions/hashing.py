"""Pairwise independent hash functions for the sketches, and the relative error of an estimate.

The hashes are built as SQL strings because a sketch needs dozens of them in one projection. Their
arguments may be integer literals or column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

DEFAULT_PRIME = 8191
MAX_PRIME = 2**31 - 1

Operand = int | str


def residue_sql(item: str, prime: Operand) -> str:
    """Return SQL for the non-negative ``item mod prime``. Hashing this instead of the item keeps products below 2**62."""
    return f"pmod(bigint({item}), {prime})"


def bucket_sql(
    residue: str, a: Operand, b: Operand, prime: Operand, width: Operand
) -> str:
    """Return SQL for the bucket index ``((a * item + b) mod prime) mod width``."""
    return f"int(({residue} * {a} + {b}) % {prime} % {width})"


def sign_sql(residue: str, a: Operand, b: Operand, prime: Operand) -> str:
    """Return SQL for the sign hash: +1 if ``(a * item + b) mod prime`` is even, otherwise -1."""
    return f"(1 - 2 * {bucket_sql(residue, a, b, prime, 2)})"


def relative_error(estimate: str, actual: str) -> Column:
    """Return ``|estimate - actual| / actual``, or 0 where the actual count is not positive."""
    return expr(f"if({actual} > 0, abs({estimate} - {actual}) / {actual}, 0D)")
