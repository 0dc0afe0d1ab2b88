"""Utilities for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import postpulse
from postpulse.llm.core.ragged import run_offsets
from postpulse.operators.frames import repartition_for_explode
from postpulse.session import filter_unset_settings
from postpulse.sources.workspace import shared_folder

# Arrays derived from a slice can use up to 80x its size. A row larger than this gets its own slice.
SLICE_BYTES = 1024 * 1024

# Each task holds several off-heap copies of a batch, which is costly at Spark's default batch size of 64 MB.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}

Columns = Mapping[str, object]

_initialized_app_ids: set[str] = set()
_init_lock = threading.Lock()


def initialize_executors(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so it need not be installed on them.

    Also applies ``BATCH_SETTINGS`` unless the session already configures an Arrow batch size.
    """
    for key, value in filter_unset_settings(spark, BATCH_SETTINGS).items():
        spark.conf.set(key, value)
    sc = spark.sparkContext
    package_dir = Path(postpulse.__file__).parent
    with _init_lock:
        if sc.applicationId in _initialized_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        # Keep the archive outside working storage, since executors that start later still need to fetch it.
        target = shared_folder(spark) / f"postpulse-{uuid.uuid4().hex}.zip"
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.path)
        _initialized_app_ids.add(sc.applicationId)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy during a task, and release unused memory on exit.

    Workers are reused across tasks. With separate allocators, a worker would retain both libraries' peak memory.
    """
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.system_memory_pool().release_unused()
        previous_pool.release_unused()
        pa.set_memory_pool(previous_pool)


def text_bytes(text: str | Column = "text") -> Column:
    """Return a binary column named ``text`` containing valid UTF-8, with nulls replaced by empty bytes."""
    valid_text = F.make_valid_utf8(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )
    return F.coalesce(valid_text, F.lit("")).cast("binary").alias("text")


def slice_bounds(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Return the (start, end) row ranges that split a binary column into slices of about ``SLICE_BYTES``."""
    sizes = pc.binary_length(column).to_numpy()
    return pairwise(
        run_offsets((sizes.cumsum(dtype="int64") - sizes) // SLICE_BYTES).tolist()
    )


def iter_slices(
    batches: Iterable[pa.RecordBatch], size_by: str = "text"
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slice_bounds(batch[size_by]):
            yield batch[start:end]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields each output batch as a mapping of name to column."""
    initialize_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with released_afterwards():
            for columns in func(batches):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to slices of rows, sized by the byte length of the ``size_by`` column."""
    return map_batches(
        df, lambda batches: map(func, iter_slices(batches, size_by)), schema
    )


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (buffer and buffer[0][key][0] != batch[key][0]):
            buffer.append(batch[:last_group_start])
            yield _flush_batches(buffer)
        buffer.append(batch[last_group_start:])
    if buffer:
        yield _flush_batches(buffer)


def _flush_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the buffer, so the rows aren't in memory twice during processing."""
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches sorted by an integer key, never splitting a group across batches.

    Unlike ``applyInArrow``, this has no per-group overhead. The caller must bound the group size.
    """
    sorted_df = repartition_for_explode(df, key).sortWithinPartitions(key)
    return map_batches(
        sorted_df, lambda batches: map(func, _rebatch_by_key(batches, key)), schema
    )
