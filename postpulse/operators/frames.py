"""DataFrame utilities shared by the operators."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postpulse.schemas import parse_column_types
from postpulse.session import get_fixed_partition_count

BROADCAST_ROWS = 100_000
COPIES_PER_CHUNK = 10_000


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that are evaluated exactly once per row.

    With ``withColumn``, the optimizer inlines a column's expression into each filter and lambda that uses it,
    so a JSON parse or a regex scan runs many times. It cannot inline across a single-row generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    replaced_cols = [df[name] for name in columns if name in df.columns]
    extended = df.select("*", F.inline(F.array(F.struct(*fields))))
    return extended.drop(*replaced_cols) if replaced_cols else extended


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup_table: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Spark broadcasts the table if it turns out to be small. Otherwise skew join handling splits a hot key across
    tasks, but only when both sides come directly from a shuffle. Wrapping the join key in a no-op expression
    stops Spark from reusing the partitioning of an aggregation that produced the table.
    """
    return df.join(
        lookup_table.withColumn(join_key, F.greatest(join_key, join_key)), join_key, how
    )


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Return all rows if there are at most ``limit``, otherwise None. Fetches at most ``limit + 1`` rows."""
    rows = df.coalesce(1).limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def has_at_most_rows(df: DataFrame, limit: int) -> bool:
    """Return whether ``df`` has at most ``limit`` rows. Reads at most ``limit + 1`` rows."""
    return df.coalesce(1).limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``limit`` rows. Otherwise leave the join strategy to Spark."""
    return F.broadcast(df) if has_at_most_rows(df, limit) else df


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as a single JSON string that the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def repartition_for_explode(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to a fixed count before an explode. AQE would otherwise coalesce the rows into few partitions."""
    return df.repartition(get_fixed_partition_count(df.sparkSession), *partition_cols)


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times in ``count_col``. Large counts are chunked across tasks to avoid skew."""
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), F.col(count_col), F.lit(chunk)))
    )
    copy_indices = F.sequence(
        "_from", F.least(F.col(count_col), F.col("_from") + (chunk - 1))
    )
    return (
        repartition_for_explode(chunks, *chunks.columns)
        .withColumn("_copy", F.explode(copy_indices))
        .drop(count_col, "_from", "_copy")
    )


def literal_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    records = [dict(zip(parse_column_types(schema), row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(records, f"array<struct<{schema}>>"))
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT cast(NULL AS struct<{schema}>) AS row) WHERE false"
    )


def conform_to_schema(
    df: DataFrame, schema: str, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Missing columns take their default, or null."""
    defaults = defaults or {}
    return df.select(
        *[
            (F.col(name) if name in df.columns else defaults.get(name, F.lit(None)))
            .cast(data_type)
            .alias(name)
            for name, data_type in parse_column_types(schema).items()
        ]
    )
