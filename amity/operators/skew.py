"""Lookup joins that stay balanced when a few keys hold most rows.

A shuffled join sends every row of one key to one task. When a hub account
is the key of a tenth of the rows, that task does a tenth of the job. The
lookup below splits the keys into a bounded set of known hot keys and the
rest:

* rows with a hot key get their values from the lookup rows of the hot keys
  only, broadcast (at most ``len(hot_ids)`` rows) and joined map-side; they
  and their values never enter a shuffle;
* the other rows take the shuffled join, on keys of bounded frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    values: list[str],
    hot_ids: list[int],
) -> DataFrame:
    """Left-join ``values`` of ``lookup`` onto ``df`` where ``df[key]`` equals
    ``lookup[lookup_key]``; ``lookup`` must be unique on its key.

    ``hot_ids`` are the keys expected to be frequent in ``df`` (a bounded
    list).
    """
    names = {v: f"_v_{v}" for v in values}
    vals = lookup.select(F.col(lookup_key).alias("_lk"), *(F.col(v).alias(n) for v, n in names.items()))
    match = F.col(key) == F.col("_lk")
    out = [*map(F.col, df.columns), *(F.col(n).alias(v) for v, n in names.items())]
    if not hot_ids:
        return df.join(vals, match, "left").select(*out)

    hot = F.coalesce(F.col(key).isin(hot_ids), F.lit(False))
    # Bounded by len(hot_ids) rows, so the broadcast is safe at any scale.
    hot_vals = F.broadcast(vals.where(F.col("_lk").isin(hot_ids)))
    with_hot = df.where(hot).join(hot_vals, match, "left").select(*out)
    return with_hot.unionByName(df.where(~hot).join(vals, match, "left").select(*out))
