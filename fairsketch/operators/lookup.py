"""Many-to-one joins against a lookup table that has at most one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, spark_partition_id

from fairsketch.runtime import broadcast_if_small, checkpoint_to_shared_dir

NUM_SALT_BUCKETS = 1024


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe join that tolerates arbitrary key skew in ``df``.

    A small lookup table is broadcast. Otherwise ``df`` is salted, and each lookup row is replicated
    only for the salts that occur with its key, so no single task receives all rows of a hot key.
    """
    maybe_broadcast = broadcast_if_small(lookup_df)
    if maybe_broadcast is not lookup_df:
        return join_null_safe(df, maybe_broadcast, keys, how)
    # Salt by partition ID to spread even fully duplicate rows. Checkpoint so both join sides see the same salts.
    salt = pmod(spark_partition_id(), lit(NUM_SALT_BUCKETS))
    salted = checkpoint_to_shared_dir(df.withColumn("_salt", salt))
    salted_lookup = join_null_safe(
        salted.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return join_null_safe(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")
