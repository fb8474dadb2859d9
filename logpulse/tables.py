"""Reading the stored tables of a data directory, in batch or as a stream.

A data directory holds one Parquet table per name, stored either as a
single ``<name>.parquet`` file or as a ``<name>.parquet`` folder of part
files.  Batch reads accept both; stream reads need to know which, because
a file stream source watches a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logpulse.session import work_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` once to a new folder under the shared checkpoint folder and read them back.

    What follows sees the same rows in the same partitions each time, whatever executors are lost.
    """
    path = work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(path)
    return fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      schema: StructType | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one stored table as they appear.

    The schema is taken from the table as it is now unless given; a file
    stream never infers it per batch.  A folder table is watched as a
    folder; a single-file table is watched through its parent folder with
    a filter on its file name.
    """
    path = table_path(data_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def absolute_path(spark: SparkSession, path: str) -> str:
    """The absolute path part of ``path`` on its file system, without scheme or authority."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toUri().getPath()).rstrip("/")
