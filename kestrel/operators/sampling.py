"""Exact-size random samples without replacement, computed in parallel.

Every row gets a pseudo-random 64-bit key ``xxhash64(id, seed)``; the sample
is the ``n`` rows with the smallest keys.  Rather than sorting the table, the
key range is cut where about n - 6*sqrt(n) and n + 6*sqrt(n) rows lie below:
rows under the lower cut are taken, rows above the upper cut are dropped, and
only the thin band between the cuts (a few times sqrt(n) rows) is ordered to
take exactly the missing rows.  Cuts that miss are widened and retried.  The
same seed always gives the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

_TWO63 = 9.223372036854775808e18
_TWO64 = 1.8446744073709551616e19


def exact_sample(df: DataFrame, n: int, id_col: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df`` chosen at random (rows must have
    distinct ``id_col`` values for the choice to be a set of distinct rows)."""
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    keyed = df.withColumn("_key", key).withColumn(
        "_u", (F.col("_key").cast("double") + _TWO63) / _TWO64)
    total = df.count()
    if n <= 0:
        return df.limit(0)
    if n >= total:
        return df
    spread = 6.0
    while True:
        margin = spread * math.sqrt(n) + 1.0
        lo = max(0.0, (n - margin) / total)
        hi = min(1.0, (n + margin) / total) if spread < 1e6 else 1.0
        if spread >= 1e6:
            lo = 0.0
        counts = keyed.agg(F.count_if(F.col("_u") < lo).alias("below"),
                           F.count_if((F.col("_u") >= lo) & (F.col("_u") < hi)).alias("band")).first()
        below, band = counts["below"], counts["band"]
        if hi >= 1.0:
            band = total - below
        if below <= n <= below + band:
            break
        spread *= 8.0
    taken = keyed.filter(F.col("_u") < lo)
    band_rows = keyed.filter((F.col("_u") >= lo) & ((F.col("_u") < hi) if hi < 1.0 else F.lit(True)))
    rest = band_rows.orderBy("_key", id_col).limit(n - below)
    return taken.unionByName(rest).drop("_key", "_u")
