"""Reading topics and keyed-line files, in batch and as streams.

A topic is stored as a table of delivered records (see ``schemas.TOPIC``).  Its
*arrival order* is ``rec_ts`` then ``seq``; rows with equal ``seq`` are re-delivered
copies of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow import schemas

ARRIVAL_ORDER = ("rec_ts", "seq")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a topic table with its declared columns."""
    df = read_table(spark, tables_dir, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TOPIC.fields])


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_topic_stream(spark: SparkSession, tables_dir: str, name: str,
                      schema: T.StructType = schemas.TOPIC,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic table.

    A table stored as a folder of parquet files streams file by file (new files are
    picked up as they land; ``max_files_per_trigger`` caps a micro-batch). A table
    stored as one parquet file streams as one micro-batch.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def distinct_records(topic: DataFrame) -> DataFrame:
    """One row per record: drops re-delivered copies (equal ``seq``).

    Copies are equal in every column, so which one survives does not matter.
    Producer retries have their own ``seq`` and stay. The de-duplication is an
    aggregation on ``seq``. Records are shuffled first: combining them where they are read would
    sort whole input files in memory, which are many times larger than on disk, and copies are few.
    """
    return topic.repartition("seq").dropDuplicates(["seq"])


def read_keyed_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Keyed-line file (``KEY|JSON`` per line) split at the first ``|``.

    Returns ``seq``, ``rec_ts``, ``line``, ``rec_key`` (text before the first ``|``,
    kept exactly) and ``payload`` (the rest); both are null for a line without ``|``.
    """
    df = read_table(spark, tables_dir, name)
    return split_keyed_lines(df)


def split_keyed_lines(df: DataFrame, separator: str = "|") -> DataFrame:
    pos = F.locate(separator, F.col("line"))
    return df.select(
        "seq", "rec_ts", "line",
        F.when(pos > 0, F.substring(F.col("line"), F.lit(1), pos - 1)).alias("rec_key"),
        F.when(pos > 0, F.expr(f"substring(line, locate('{separator}', line) + 1)")).alias("payload"),
    )
