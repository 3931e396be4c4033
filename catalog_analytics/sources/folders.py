"""Numbered table folders, and tables that are replaced in one step.

A folder such as ``version=3/`` is complete once Spark has left its ``_SUCCESS``
marker, which it writes last. Readers take complete folders only, so a stopped
write never shows. Folders are listed through the Hadoop file system of the
session, so any storage Spark can write to works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "version="

LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 100


def _fs(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, hadoop_path = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let each task of the session list many folders, unless the session has a setting of its own.

    Spark's default is one task per folder, up to 10,000. Starting such a task takes far
    longer than listing a folder of one file, and a stream lists its whole input at every start.
    """
    if spark.conf.get(LISTING_TASKS_KEY, None) is None:
        spark.conf.set(LISTING_TASKS_KEY, LISTING_TASKS)


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, marker = _fs(spark, f"{path}/{SUCCESS_MARKER}")
    return bool(fs.exists(marker))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _fs(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder or file its final name in one step, so that readers see all of it or nothing."""
    fs, hadoop_path = _fs(spark, source)
    if not fs.rename(hadoop_path, _fs(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, hadoop_path = _fs(spark, path)
    opened = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8")
    finally:
        opened.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which appears in one step. One that is there already stays as it is."""
    fs, hadoop_path = _fs(spark, path)
    if fs.exists(hadoop_path):
        return
    folder, _, name = path.rpartition("/")
    aside = f"{folder}/_writing-{name}-{uuid.uuid4().hex}"
    created = fs.create(_fs(spark, aside)[1])
    created.write(bytearray(text.encode()))
    created.close()
    move(spark, aside, path)


def numbers(names: list[str], prefix: str) -> list[int]:
    """The numbers of the folders named ``prefix<number>``, ascending."""
    return sorted(int(name[len(prefix):]) for name in names if name.startswith(prefix) and name[len(prefix):].isdigit())


def newest_complete(spark: SparkSession, folder: str, candidates: list[int], prefix: str) -> int | None:
    """The greatest of ``candidates`` whose folder is complete."""
    return next((n for n in reversed(candidates) if is_complete(spark, f"{folder}/{prefix}{n}")), None)


def replace_table(table: DataFrame, folder: str) -> DataFrame:
    """Make ``table`` the newest version of the table in ``folder`` and return it as read back.

    The version before stays readable until this one is complete, and afterwards for
    jobs that have begun to read it. Of two writers at once, one fails.
    """
    spark = table.sparkSession
    version = max(numbers(child_names(spark, folder), VERSION_PREFIX), default=0) + 1
    path = f"{folder}/{VERSION_PREFIX}{version}"
    table.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of the table in ``folder``."""
    version = newest_complete(spark, folder, numbers(child_names(spark, folder), VERSION_PREFIX), VERSION_PREFIX)
    if version is None:
        raise FileNotFoundError(f"no complete version of a table in {folder}")
    return spark.read.parquet(f"{folder}/{VERSION_PREFIX}{version}")
