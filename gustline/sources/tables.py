"""Reading the project's Parquet tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of part files, in the scan's own splits."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path from which a stream reads the table, whether it is one file or a folder of part files.

    A stream takes a single file only through a pattern, so the last letter of the
    name becomes one. A stream over nothing would wait in silence, so a missing table is an error here.
    """
    path = table_path(data_dir, name)
    spark.read.parquet(path)
    return f"{path[:-1]}[{path[-1]}]"
