"""Frequency sketch parameters: width, prime modulus and hash function coefficients."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fairsketch.functions.hashing import DEFAULT_PRIME, MAX_PRIME
from fairsketch.runtime import collect_at_most, require_at_least

COUNT_MIN = "cm"
COUNT_SKETCH = "cs"
ALL_SKETCH_KINDS = (COUNT_MIN, COUNT_SKETCH)

# Hash families required by each sketch kind: bucket hashes for both, plus sign hashes for Count Sketch.
HASH_FAMILIES = {COUNT_MIN: ("cm",), COUNT_SKETCH: ("cs", "sign")}

MAX_COEFFICIENT_ROWS = 100_000

Coefficients = tuple[tuple[int, int], ...]


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


class IncompatibleSketchesError(ValueError):
    """Raised when combining sketches that were built with different hash functions."""


@dataclass(frozen=True)
class SketchSpec:
    """Parameters of a Count-Min sketch, a Count Sketch, or both with the same depth and width.

    ``cm``, ``cs`` and ``sign`` hold one coefficient pair ``(a, b)`` per sketch row. Items that are
    congruent modulo ``prime`` collide in every row. If ``scramble_seed`` is set, items are first hashed
    to 64 bits, so that patterns in the data cannot cause systematic collisions modulo the prime.
    """

    width: int
    prime: int = DEFAULT_PRIME
    cm: Coefficients = ()
    cs: Coefficients = ()
    sign: Coefficients = ()
    scramble_seed: int | None = None

    def __post_init__(self):
        for family in ("cm", "cs", "sign"):
            object.__setattr__(self, family, tuple(map(tuple, getattr(self, family))))
        require_at_least(1, depth=self.depth, width=self.width)
        if self.prime > MAX_PRIME or not _is_prime(self.prime):
            raise ValueError(
                f"prime must be a prime number up to {MAX_PRIME}, got {self.prime}"
            )
        if len(self.cs) != len(self.sign) or {len(self.cm), len(self.cs)} - {
            0,
            self.depth,
        }:
            raise ValueError(
                "every hash family in use needs one pair of coefficients per sketch row"
            )
        if not all(
            0 < a < self.prime and 0 <= b < self.prime
            for a, b in self.cm + self.cs + self.sign
        ):
            raise ValueError(
                "coefficients must satisfy 0 < a < prime and 0 <= b < prime"
            )

    @property
    def depth(self) -> int:
        return max(len(self.cm), len(self.cs))

    @property
    def kinds(self) -> tuple[str, ...]:
        return tuple(kind for kind in ALL_SKETCH_KINDS if getattr(self, kind))

    @classmethod
    def draw(
        cls,
        depth: int,
        width: int,
        seed: int,
        kinds: Sequence[str] = ALL_SKETCH_KINDS,
        prime: int = DEFAULT_PRIME,
    ) -> SketchSpec:
        """Sample coefficient pairs uniformly without replacement. The result is deterministic for a given seed."""
        require_at_least(1, depth=depth)
        families = [family for kind in kinds for family in HASH_FAMILIES[kind]]
        encoded_pairs = random.Random(seed).sample(
            range(prime, prime * prime), depth * len(families)
        )
        pairs = [divmod(encoded, prime) for encoded in encoded_pairs]
        return cls(
            width,
            prime,
            **{family: pairs[i :: len(families)] for i, family in enumerate(families)},
        )

    def require_same(self, other: SketchSpec) -> None:
        mismatched_fields = [
            name
            for name in ("depth", *asdict(self))
            if getattr(self, name) != getattr(other, name)
        ]
        if mismatched_fields:
            raise IncompatibleSketchesError(
                f"the sketches differ in {', '.join(mismatched_fields)}"
            )

    def coefficient_columns(self) -> list[Column]:
        """Return columns such as ``cm_a`` and ``cm_b`` that look up the coefficients by ``row_idx``."""
        return [
            lit(list(values))[col("row_idx")].cast("bigint").alias(f"{family}_{name}")
            for family in ("cm", "cs", "sign")
            for name, values in zip("ab", zip(*getattr(self, family)))
        ]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> SketchSpec:
        return cls(**json.loads(text))


@dataclass(frozen=True)
class HashFunctionSet:
    """A stored set of hash functions, used to build specs of any depth up to its number of rows."""

    name: str
    prime: int
    pairs: Mapping[tuple[str, int], tuple[int, int]]

    def spec(
        self, depth: int, width: int, kinds: Sequence[str] = ALL_SKETCH_KINDS
    ) -> SketchSpec:
        """Build a spec from rows 0 to ``depth - 1`` of this set."""
        families = [family for kind in kinds for family in HASH_FAMILIES[kind]]
        try:
            coefficients = {
                family: [self.pairs[family, row_idx] for row_idx in range(depth)]
                for family in families
            }
        except KeyError as missing_key:
            raise ValueError(
                f"hash set {self.name!r} has no function for family and row {missing_key}"
            ) from None
        return SketchSpec(width, self.prime, **coefficients)


def load_hash_sets(coefficients_df: DataFrame) -> list[HashFunctionSet]:
    """Load all sets, sorted by name, from rows of ``hash_set``, ``hash_family``, ``row_idx``, ``a``, ``b`` and ``prime``."""
    rows = collect_at_most(coefficients_df, MAX_COEFFICIENT_ROWS, "hash functions")
    hash_sets = []
    for name in sorted({row.hash_set for row in rows}):
        set_rows = [row for row in rows if row.hash_set == name]
        if len({row.prime for row in set_rows}) > 1:
            raise ValueError(f"hash set {name!r} mixes several primes")
        hash_sets.append(
            HashFunctionSet(
                name,
                set_rows[0].prime,
                {(row.hash_family, row.row_idx): (row.a, row.b) for row in set_rows},
            )
        )
    return hash_sets


def hash_set(coefficients_df: DataFrame, name: str) -> HashFunctionSet:
    """Load one set by name from a coefficient table. See ``load_hash_sets`` for the schema."""
    matches = load_hash_sets(coefficients_df.where(col("hash_set") == name))
    if not matches:
        raise ValueError(f"there is no hash set {name!r}")
    return matches[0]
