"""Register lake directories as external tables so they can be queried by name in SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chartlake.sources.filesystem import Folder


def quoted(identifier: str) -> str:
    """Quote a SQL identifier, escaping any backticks."""
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class Catalog:
    """A database in the session catalog, created at `root` if it does not exist."""

    spark: SparkSession
    database: str
    root: str

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def add_table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        file_format: str,
        folder: Folder,
    ) -> bool:
        """Create an external table, or add new columns if it exists. Return True if it was created.

        Raises `ValueError` if the name is already registered to a different location.
        """
        root = _location_literal(Folder(self.spark, self.root))
        table = self.full_name(name)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {root}"
        )
        if self.spark.catalog.tableExists(table):
            self._require_location(table, folder)
            existing_columns = set(self.spark.table(table).columns)
            if new_fields := [
                field for field in schema if field.name not in existing_columns
            ]:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
                )
            return False
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING {file_format}"
            f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            f" LOCATION {_location_literal(folder)}"
        )
        return True

    def find_partitions(self, name: str) -> None:
        """Discover and register all partitions under the table's location."""
        self.spark.catalog.recoverPartitions(self.full_name(name))

    def add_partitions(
        self, name: str, columns: Sequence[str], partitions: Sequence[Sequence[str]]
    ) -> None:
        """Register partitions from their string values. An empty string represents null."""
        table, clauses = self.full_name(name), []
        for values in partitions:
            literals = (_sql_literal(value) if value else "NULL" for value in values)
            partition_spec = map("{} = {}".format, map(quoted, columns), literals)
            clauses.append(f"PARTITION ({', '.join(partition_spec)})")
        if clauses:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")
        self.spark.catalog.refreshTable(table)

    def add_view(self, name: str, table: str, condition: str) -> None:
        """Create a view of `table` filtered by a SQL condition, unless the view already exists."""
        query = f"SELECT * FROM {self.full_name(table)} WHERE {condition}"
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.full_name(name)} AS {query}")

    def _require_location(self, table: str, folder: Folder) -> None:
        details_df = self.spark.sql(f"DESCRIBE EXTENDED {table}")
        location = details_df.filter(col("col_name") == "Location").first()["data_type"]
        if not any(map(folder.is_at, (location, unquote(location)))):
            raise ValueError(f"{table} already names the table at {location}.")


def _location_literal(folder: Folder) -> str:
    return _sql_literal(unquote(folder.uri()))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
