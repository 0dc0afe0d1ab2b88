"""Reader for a folder of input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.analysis import ResultTables
from postpulse.operators.feed import filter_language
from postpulse.operators.topics import TopicTable
from postpulse.operators.words import Lexicon, StopWords
from postpulse.schemas import INPUT_TABLES, STORED_TABLE_NAMES
from postpulse.sources.folders import Folder

# The minimum input size that justifies a text-processing task, and the minimum split size of a file scan.
MIN_TASK_BYTES = 128 * 1024
MIN_SPLIT_BYTES = 4 * 1024 * 1024


class TableReader:
    """Reads the tables in a data folder using their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Folder(spark, data_dir)

    def location(self, name: str) -> Folder:
        return self._folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            self.location(name).path
        )

    def texts(self, name: str) -> DataFrame:
        """Read a table with enough parallelism for expensive text processing.

        Tables too small for one split per core are repartitioned round-robin, and larger ones are scanned as is.
        This adds no shuffle at scale, but does not eliminate a downstream shuffle at any size.
        """
        df = self.read(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        # The scan has already listed its files, so their size is available from the plan statistics.
        size = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
        num_partitions = min(num_cores, size // MIN_TASK_BYTES)
        return (
            df
            if num_partitions < 2 or size >= num_cores * MIN_SPLIT_BYTES
            else df.repartition(num_partitions)
        )

    def english_posts(self) -> DataFrame:
        return filter_language(self.texts("posts"))

    def stored(self) -> ResultTables:
        """Read the result tables written by earlier analyzer runs."""
        return ResultTables(
            **{
                name: self.read(stored_name)
                for name, stored_name in STORED_TABLE_NAMES.items()
            }
        )

    def lexicon(self) -> Lexicon:
        return Lexicon(self.read("lexicon"), self.read("modifier_words"))

    def stop_words(self) -> StopWords:
        return StopWords(self.read("stop_words"))

    def topics(self) -> TopicTable:
        return TopicTable(self.read("topic_phrases"))
