"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (rows) that is shipped whole to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000

# Above the limit, every join key is spread over this many shuffle tasks.
SALT_BUCKETS = 32

_SALT = "_join_salt"


def join_small(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner",
               row_limit: int = BROADCAST_ROW_LIMIT, materialize: bool = True,
               salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it is small.

    ``small`` is first written to the checkpoint folder (unless ``materialize``
    is False because it already was) and counted. Up to ``row_limit`` rows it is
    broadcast and ``big`` is never shuffled. Beyond that the join shuffles, with
    each row of ``big`` given one of ``salt_buckets`` salts and ``small``
    replicated once per salt, so a key holding a large share of ``big`` is
    spread over many tasks instead of landing in one.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_small supports inner and left joins")
    if materialize:
        small = small.checkpoint(eager=True)
    if small.count() <= row_limit:
        return big.join(F.broadcast(small), on=on, how=how)
    keys = [on] if isinstance(on, str) else list(on)
    salted_big = big.withColumn(
        _SALT, F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)).cast("int"))
    salted_small = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, on=[*keys, _SALT], how=how).drop(_SALT)
