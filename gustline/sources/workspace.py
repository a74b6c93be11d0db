"""A run's own tables and checkpoints, in a fresh folder under the shared root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.schemas import HISTORY
from gustline.session import new_table_name, new_workspace
from gustline.sources.stores import create_cell_table, create_history_table, create_outbox_table


class Workspace:
    """Creates stores for one run; nothing here is shared with another run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_workspace(spark, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return new_table_name(name)

    def history(self, initial: DataFrame | None = None, schema=HISTORY) -> str:
        return create_history_table(self.spark, self.table("history"), self.path(self.table("history")),
                                    initial, schema)

    def cells(self, initial: DataFrame | None = None, segmented: bool = False) -> str:
        return create_cell_table(self.spark, self.table("cells"), self.path(self.table("cells")), initial, segmented)

    def outbox(self, initial: DataFrame | None = None) -> str:
        return create_outbox_table(self.spark, self.table("outbox"), self.path(self.table("outbox")), initial)
