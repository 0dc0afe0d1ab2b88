"""Ranks and running aggregates for data that is too large or too skewed for one window partition.

Rows are split into contiguous blocks in sort order. One window aggregates within each block, and a second
window over the per-block aggregates computes the offset contributed by all preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_COLUMN = "_block"


def assign_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into roughly equal blocks and add the partition ID as the block ID.

    Range boundaries are resampled on each run, so the result must be materialized if it is read more than once.
    """
    return df.repartitionByRange(*order).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )


def with_preceding_aggregates(
    blocked_df: DataFrame,
    order: Sequence[Column | str],
    *,
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each ``by`` group, excluding the current row.

    The first row of a group gets 0 for sums and null for maxima.
    """
    sums, maxima = sums or {}, maxima or {}
    aggs = {name: (F.sum, value) for name, value in sums.items()}
    aggs |= {name: (F.max, value) for name, value in maxima.items()}
    within_block = (
        Window.partitionBy(*by, BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    across_blocks = (
        Window.partitionBy(*by)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked_df.groupBy(*by, BLOCK_COLUMN)
        .agg(*[fn(value).alias(name) for name, (fn, value) in aggs.items()])
        .select(
            *by,
            BLOCK_COLUMN,
            *[
                fn(name).over(across_blocks).alias(f"_{name}")
                for name, (fn, _) in aggs.items()
            ],
        )
    )
    return (
        blocked_df.withColumns(
            {name: fn(value).over(within_block) for name, (fn, value) in aggs.items()}
        )
        .join(block_offsets, [*by, BLOCK_COLUMN])
        .selectExpr(
            *blocked_df.columns,
            *[f"coalesce({name}, 0) + coalesce(_{name}, 0) AS {name}" for name in sums],
            *[f"greatest({name}, _{name}) AS {name}" for name in maxima],
        )
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups stay cheap.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top(df: DataFrame, metric_col: str, tiebreak_col: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest ``metric_col``, with their rank in ``place``.

    Each task emits only its local top ``k``.
    """
    top_rows = df.orderBy(F.desc(metric_col), tiebreak_col).limit(k)
    sorted_rows_sql = f"sort_array(collect_list(struct(-{metric_col}, {tiebreak_col}, struct(*) AS row))).row"
    return (
        top_rows.selectExpr(f"{sorted_rows_sql} AS rows")
        .selectExpr("posexplode(rows) AS (index, row)")
        .selectExpr("index + 1 AS place", "row.*")
    )
