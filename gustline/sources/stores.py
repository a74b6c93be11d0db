"""The stores the alerting jobs write: history, keyed cells and the alert outbox.

All three are catalog tables over Parquet. History is appended by position. It is
partitioned by the write that added the rows, so a repeated write replaces its own rows.
The keyed store keeps versioned cells and is resolved on read, which makes an
upsert a plain append and a retried batch harmless. The outbox is appended
only with alert ids it does not hold yet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.schemas import ALERT, CELL, HISTORY, HISTORY_ORIGIN

ALERT_ID = ("run_name", "batch_id", "station")


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, table: str, path: str, schema,
                 initial: DataFrame | None = None, partition: str | None = None) -> str:
    """Create a Parquet table at ``path`` and optionally load its first rows."""
    layout = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition})" if partition else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet {layout} LOCATION '{path}'")
    if initial is not None:
        append_by_position(initial, table)
    return table


def create_history_table(spark, table, path, initial=None, schema=HISTORY):
    """Create a history table: wind_mph, localtime, is_alert, then each row's batch and the write that added it."""
    return create_table(spark, table, path, T.StructType([*schema.fields, *HISTORY_ORIGIN.fields]), initial, "written_by")


def create_cell_table(spark, table, path, initial=None, segmented=False):
    """Create a keyed store table of versioned cells.

    A ``segmented`` one is partitioned by the write that added the versions, so
    ``compact_segments`` can run while jobs go on writing.
    """
    if not segmented:
        return create_table(spark, table, path, CELL, initial)
    create_table(spark, table, path, T.StructType([*CELL.fields, HISTORY_ORIGIN["written_by"]]), partition="written_by")
    if initial is not None:
        write_as(initial, table, "initial")
    return table


def create_outbox_table(spark, table, path, initial=None):
    """Create an alert outbox table."""
    return create_table(spark, table, path, ALERT, initial)


def read_store(spark: SparkSession, table: str) -> DataFrame:
    """Read a store afresh, so writes made earlier in the same session are seen."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append_by_position(df: DataFrame, table: str) -> None:
    """Append to an existing table, matching columns by position.

    The rows are first put in the target's column order by name, so a join
    that moved a key column cannot shift values into the wrong column. Columns
    that the rows lack are null.
    """
    _in_table_order(df, table).write.insertInto(table)


def _in_table_order(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in df.sparkSession.table(table).schema.fields])


def write_as(df: DataFrame, table: str, written_by: str) -> None:
    """Append rows to a table partitioned by write, as the write ``written_by``; a repeated write replaces what it left before."""
    rows = _in_table_order(df.withColumn("written_by", F.lit(written_by)), table)
    rows.write.mode("overwrite").insertInto(table, overwrite=True)


def append_new_alerts(notices: DataFrame, table: str, run_name: str | None = None,
                      batch_span=None) -> None:
    """Append notices whose id ``(run_name, batch_id, station)`` the outbox lacks.

    A rerun of a batch that already wrote its notice adds nothing. A null
    station matches a null station. Given the notices' run and batch-id span,
    only that slice of the outbox is read, which the Parquet scan prunes by
    its statistics since the outbox is appended in batch order.
    """
    existing = read_store(notices.sparkSession, table)
    if run_name is not None:
        existing = existing.where(F.col("run_name") == run_name)
    if batch_span is not None and batch_span[0] is not None:
        existing = existing.where(F.col("batch_id").between(int(batch_span[0]), int(batch_span[1])))
    existing = existing.select(*ALERT_ID)
    cond = [notices[c].eqNullSafe(existing[c]) for c in ALERT_ID]
    fresh = notices.join(existing, cond, "left_anti")
    append_by_position(fresh, table)


def rewrite_table(spark: SparkSession, table: str, new_location: str, transform=None,
                  sort_by: str | None = None) -> DataFrame:
    """Rewrite a store's rows to ``new_location`` and point the table there.

    Parquet tables cannot be overwritten while being read, so the rows go to a
    new folder first. With ``sort_by`` the rows are range-partitioned and
    sorted on that column (adaptive execution sizes the files), so each file
    covers a narrow key range and readers filtering on it skip most files.
    The old files are left in place for the caller to retire.
    """
    rows = read_store(spark, table)
    if transform is not None:
        rows = transform(rows)
    if sort_by is not None:
        rows = rows.repartitionByRange(sort_by).sortWithinPartitions(sort_by)
    rows.write.mode("errorifexists").parquet(new_location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    return read_store(spark, table)


def compact_segments(spark: SparkSession, table: str, new_location: str, compact, before_switch=None) -> int:
    """Replace the finished writes of a segmented table by one with their rows as ``compact`` leaves them.

    Jobs may write and read meanwhile: later writes are not touched, and until the old
    ones are dropped a reader sees rows of both, so ``compact`` must keep copies harmless,
    as the newest versions of cells are. A write that is repeated after its rows were compacted
    adds such copies. Old files stay for running readers; the caller retires them later. Returns the
    number of writes replaced. ``before_switch`` is called before that, for instrumentation.
    """
    finished = [row[0].partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    if not finished:
        return 0
    compact(read_store(spark, table).where(F.col("written_by").isin(finished))).write.parquet(new_location)
    if before_switch is not None:
        before_switch()
    name = f"compacted-{uuid.uuid4().hex}"
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (written_by='{name}') LOCATION '{new_location}'")
    old = ", ".join(f"PARTITION (written_by='{write}')" for write in finished)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {old}")
    return len(finished)


def compact_history(spark: SparkSession, table: str, new_location: str) -> DataFrame:
    """Rewrite a history table into few large files sorted by key; every row is kept.

    A long-running history job adds a small partition every micro-batch; this
    maintenance job, run while the history job is stopped, restores tight per-file
    key ranges for the per-batch reads. Only each run's last write keeps its
    name, since that one may be repeated when the run starts again.
    """
    rows = read_store(spark, table)
    run = F.substring_index("written_by", "-", 1)
    last = rows.select("written_by").distinct().groupBy(run.alias("run")).agg(F.max("written_by").alias("last")).select("last")
    kept = rows.join(F.broadcast(last), F.col("written_by") == F.col("last"), "left").withColumn("written_by", F.col("last")).drop("last")
    schema = rows.schema
    kept.repartitionByRange("localtime").sortWithinPartitions("localtime").write.partitionBy("written_by").parquet(new_location)
    # The table's files stay: it was created over a location of its own.
    spark.sql(f"DROP TABLE {table}")
    create_table(spark, table, new_location, schema, partition="written_by")
    spark.catalog.recoverPartitions(table)
    return read_store(spark, table)
