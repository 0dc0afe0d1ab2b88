"""Look up each row's array of keys in a table of any size, for batch or streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from postpulse.operators.frames import lookup_join


def with_lookup_entries(
    df: DataFrame, keys: str, table: DataFrame, into: str
) -> DataFrame:
    """Add an array column ``into`` with the ``entry`` of each ``table`` row whose ``key`` is in the ``keys`` array.

    Entries follow the order of the keys. An unmatched key yields one null entry, and a null array yields null.
    The lookup is stateless, so a streaming query can switch between it and any other stateless lookup on restart.
    """
    listed = df.withColumn("_list", F.unhex(F.sha2(F.to_json(keys), 256)))
    lookup_fn = _lookup_within_batch if df.isStreaming else _lookup_by_aggregation
    return lookup_fn(listed, keys, table.select("key", "entry"), into).drop("_list")


def _lookup_by_aggregation(
    listed: DataFrame, keys: str, table: DataFrame, into: str
) -> DataFrame:
    """Look up each distinct key array once, then join the result back to the input rows."""
    exploded_keys = (
        listed.select("_list", keys)
        .distinct()
        .select("_list", F.posexplode_outer(keys).alias("place", "key"))
    )
    resolved = (
        lookup_join(exploded_keys, table, "key", "left")
        .groupBy("_list")
        .agg(
            F.expr(
                "collect_list(struct(place, entry)) FILTER (WHERE place IS NOT NULL)"
            ).alias(into)
        )
        .withColumn(into, F.sort_array(into)["entry"])
    )
    return lookup_join(listed, resolved, "_list", "left")


def _lookup_within_batch(
    listed: DataFrame, keys: str, table: DataFrame, into: str
) -> DataFrame:
    """Attach each row to its first key and regroup entries per partition, avoiding a stateful streaming aggregation."""

    # This function is pickled by value, so executors need pyarrow but not this library.
    def regroup_entries(batches):
        import numpy as np
        import pyarrow as pa

        if not (batches := list(batches)):
            return
        partition = pa.concat_batches(batches)
        list_ids = (
            partition["_list"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        positions = partition["place"].fill_null(-1).to_numpy()
        entry_hashes = partition["mark"].to_numpy()
        unique_rows, first_indices = np.unique(
            np.stack((list_ids, positions, entry_hashes), axis=1),
            axis=0,
            return_index=True,
        )
        has_key = unique_rows[:, 1] >= 0
        offsets = np.searchsorted(
            unique_rows[has_key, 0], np.arange(list_ids.max() + 2)
        ).astype(np.int32)
        entries = pa.ListArray.from_arrays(
            offsets, partition["entry"].take(first_indices[has_key])
        )
        nullable_list_ids = pa.array(
            list_ids, mask=partition["_list"].is_null().to_numpy(zero_copy_only=False)
        )
        has_row = partition["row"].is_valid()
        yield pa.record_batch(
            {
                "row": partition["row"].filter(has_row),
                into: entries.take(nullable_list_ids.filter(has_row)),
            }
        )

    # Salt with the input partition id so rows that share a hot key array are spread across tasks.
    rows = listed.select(
        F.struct("*").alias("row"),
        "_list",
        keys,
        F.spark_partition_id().alias("reader"),
    )
    exploded_keys = rows.select(
        "row", "_list", "reader", F.posexplode_outer(keys).alias("place", "key")
    )
    joined = lookup_join(
        exploded_keys.withColumn("row", F.expr("if(place > 0, NULL, row)")),
        table,
        "key",
        "left",
    )
    schema = (
        StructType()
        .add("row", listed.schema)
        .add(into, ArrayType(table.schema["entry"].dataType))
    )
    return (
        joined.select(
            "row",
            "_list",
            "reader",
            "place",
            "entry",
            F.xxhash64("entry").alias("mark"),
        )
        .repartition("reader", "_list")
        .mapInArrow(regroup_entries, schema)
        .select("row.*", into)
    )
