"""Standard table names and layouts, and the warehouse that stores the tables."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gaugehouse import schemas
from gaugehouse.sources.history import open_table, enable_history
from gaugehouse.sources.tables import (
    CatalogTable,
    FolderTable,
    Layout,
    Table,
    identifier,
)

EVENT_TABLE = "events"
FLAT_EVENT_TABLE = "flat_events"
DEAD_LETTER_TABLE = "dead_letters"
FLAT_DEAD_LETTER_TABLE = "flat_dead_letters"
DEAD_LETTER_FOLDER = "dead_letter_files"

EVENT_LAYOUT = Layout(schemas.EVENTS, schemas.HOUR_COLUMNS)
# Rows ingested from a topic keep the source message's partition and offset for lineage.
INGESTED_EVENT_LAYOUT = EVENT_LAYOUT.widened(schemas.POSITION)
DEAD_LETTER_LAYOUT = Layout(
    schemas.concat_schemas(schemas.DEAD_LETTERS, schemas.POSITION)
)
FLAT_EVENT_LAYOUT = Layout(
    schemas.concat_schemas(schemas.FLAT_PAYLOAD, schemas.POSITION).add(
        "timestamp_hour", "string"
    ),
    ("timestamp_hour",),
)


@dataclass(frozen=True)
class Warehouse:
    """A database in the session catalog whose tables are stored under ``location``.

    New tables use the ``table_format`` provider (``"parquet"``, ``"iceberg"``, ...). With
    ``keep_history``, new Parquet tables also keep a commit log.
    """

    spark: SparkSession
    location: str
    database: str = "telemetry"
    table_format: str = "parquet"
    keep_history: bool = False

    def path(self, name: str) -> str:
        return f"{self.location}/{self.database}/{name}"

    def full_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def without_history(self) -> "Warehouse":
        return replace(self, keep_history=False)

    def table(self, name: str, layout: Layout) -> CatalogTable:
        """Get or create a table and its database. Raise if the table's layout is incompatible."""
        table = self.find_table(name)
        if table is None:
            table = self._register(name, layout)
            if self.keep_history and table.is_plain and not table.location.names():
                enable_history(table)
                table = self.existing_table(name)
        table.layout.require(layout)
        return table

    def find_table(self, name: str) -> CatalogTable | None:
        """Return a table, registering it if it only exists in storage, or None if not found."""
        if not self.spark.catalog.tableExists(identifier(self.full_name(name))):
            layout = CatalogTable.noted_layout(self.spark, self.path(name))
            if layout is None:
                return None
            self._register(name, layout)
        return open_table(self.spark, self.full_name(name))

    def existing_table(self, name: str) -> CatalogTable:
        """Like :meth:`find_table`, but raise ``FileNotFoundError`` if the table does not exist."""
        table = self.find_table(name)
        if table is None:
            raise FileNotFoundError(f"there is no table {self.full_name(name)}")
        return table

    def folder(
        self, name: str, layout: Layout, file_format: str = "parquet"
    ) -> FolderTable:
        """Return a path-based table backed by a directory of files."""
        return FolderTable(self.spark, self.path(name), layout, file_format)

    def stores(self, name: str) -> list[Table]:
        """List an output's existing stores. Nested-feed dead letters use a table and a folder."""
        folder = self.folder(DEAD_LETTER_FOLDER, DEAD_LETTER_LAYOUT, "json")
        has_folder = name == DEAD_LETTER_TABLE and folder.exists()
        return [
            store for store in (self.find_table(name), has_folder and folder) if store
        ]

    def dead_letters(self) -> DataFrame | None:
        """Read the nested feed's dead letters, or return None if no dead-letter store exists."""
        dfs = [store.read() for store in self.stores(DEAD_LETTER_TABLE)]
        return reduce(DataFrame.unionByName, dfs) if dfs else None

    def _register(self, name: str, layout: Layout) -> CatalogTable:
        full_name = self.full_name(name)
        path = self.path(name)
        return CatalogTable.register(
            self.spark, full_name, layout, path, self.table_format
        )
