"""Joins of large event tables to small per-group tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import cut_lineage

# A per-group table is broadcast only when it has at most this many rows;
# beyond it the join is a shuffle join, where adaptive execution splits hot keys.
BROADCAST_ROW_LIMIT = 2_000_000


def sized_for_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Materialise ``small`` once and tell whether it fits a broadcast.

    The table is checkpointed, so counting it and joining with it read the
    stored rows instead of recomputing the aggregate over the events.
    """
    stored = cut_lineage(small)
    return stored, stored.count() <= limit


def join_small(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    null_safe: bool = False,
    limit: int = BROADCAST_ROW_LIMIT,
    sized: bool | None = None,
) -> DataFrame:
    """Inner equi-join of ``big`` to a per-group table ``small`` on ``keys``.

    ``small`` is broadcast when its measured size allows, so the events are
    never shuffled by their (possibly skewed) group keys; otherwise a shuffle
    join is planned. Null keys never match unless ``null_safe`` is set, in
    which case nulls match nulls and the keys keep their values. A caller
    that has already stored and measured ``small`` passes ``sized``.
    """
    if sized is None:
        stored, fits = sized_for_broadcast(small, limit)
    else:
        stored, fits = small, sized
    side = F.broadcast(stored) if fits else stored
    if not null_safe:
        return big.join(side, keys, "inner")
    renamed = side.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                          *[c for c in side.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [big[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys])
    joined = big.join(renamed, cond, "inner")
    return joined.drop(*[f"_k_{k}" for k in keys])
