"""Content digests that let a job distinguish a rerun from a run on different input."""

import hashlib
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.frames import union_all


def _row_hash(df: DataFrame) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    columns = [df[name] for name in sorted(df.columns)]
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28, 0)")


def content_checksum(df: DataFrame) -> Column:
    """Return an order-independent checksum aggregate over all rows, including duplicates."""
    return F.sum(_row_hash(df))


def digest(*dfs: DataFrame, measured: Decimal | None = None) -> str:
    """Return a short digest of the DataFrames' contents and ``measured``, a precomputed ``content_checksum``."""
    hashes_df = union_all(
        df.select((_row_hash(df) * position).alias("hash"))
        for position, df in enumerate(dfs, 1)
    )
    return hashlib.sha256(
        f"{hashes_df.agg(F.sum('hash')).first()[0]} {measured}".encode()
    ).hexdigest()[:16]
