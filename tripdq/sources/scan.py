"""Reading batches and the other tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with the schema stored in it.

    Nothing is cast or filtered here, so later filters and projections still reach the scan.
    """
    return spark.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder that holds one ``<name>.parquet`` per table."""
    return scan_parquet(spark, table_path(tables_dir, name))


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the session reads it from."""
    fs, hadoop_path = _status(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system the session reads it from."""
    fs, hadoop_path = _status(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``; none where it does not exist."""
    fs, hadoop_path = _status(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()]


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter under which a file stream finds the table at ``path``.

    A table stored as a folder is streamed as it is; a single file is found through its folder
    and its own name, because a file stream needs a folder.
    """
    if is_folder(spark, path):
        return path, None
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder or ".", name
