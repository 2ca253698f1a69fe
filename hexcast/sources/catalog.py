"""Output tables registered in the session catalog, for access from SQL and other tools."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hexcast.sources.table import Table, Version


def sql_string_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable(Table):
    """A `Table` whose current version is exposed as the external table `name`, with its description and `primary_key`.

    The catalog entry always points to one complete directory and is updated atomically unless the schema changes.
    Every append or upsert therefore rewrites the table; prefer a path-based table for many small batches.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        super().__init__(spark, path)
        self.name = name

    def _commit(self, version: Version) -> Table:
        if version.last_write or not version.base_rows:
            version = self._compacted(version)
        # Update the catalog first, so a job interrupted between the two steps rewrites this version on retry.
        self._point_at(version)
        return super()._commit(version)

    def _point_at(self, version: Version) -> None:
        spark, name = self.spark, self.name
        schema = StructType.fromJson(version.schema).toNullable()
        location = sql_string_literal(self._location(version))
        is_registered = spark.catalog.tableExists(name)
        if (
            is_registered
            and self.exists()
            and spark.table(name).schema.toDDL() == schema.toDDL()
        ):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            if is_registered:
                # Dropping a managed table would delete its files, so point it to an unused location first.
                spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {sql_string_literal(f'{self.path}/{version.folder}/nothing')}"
                )
                spark.sql(f"DROP TABLE {name}")
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING {version.file_format} LOCATION {location}"
            )
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES (primary_key = {sql_string_literal(','.join(version.key))})"
        )
        spark.sql(
            f"COMMENT ON TABLE {name} IS {sql_string_literal(version.description)}"
        )
        spark.catalog.refreshTable(name)
