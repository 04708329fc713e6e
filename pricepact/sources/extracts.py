"""Read input tables from a folder of Parquet tables or from a catalog database."""

from pyspark.sql import DataFrame, SparkSession

from pricepact.session import configure_session
from pricepact.sources import erp
from pricepact.sources.filesystem import Location
from pricepact.sources.schemas import SCHEMAS

_CATALOG, _ERP = "catalog:", "erp:"


class Extracts:
    """Provides access to the tables in `SCHEMAS` by name, e.g. `extracts["materials"]`.

    `origin` is a folder that holds each table as a file or folder `<name>.parquet`;
    `catalog:<database>` for catalog tables with these names; or `erp:<database>` for raw ERP tables.
    A DataFrame passed as a keyword argument overrides the table of the same name.
    """

    def __init__(self, spark: SparkSession, origin: str, **replacements: DataFrame):
        self.spark = configure_session(spark)
        self._origin = origin.rstrip("/")
        self._replacements = replacements
        self._tables = dict(replacements)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def replacing(self, **replacements: DataFrame) -> "Extracts":
        """Return a copy with the given tables overridden."""
        return Extracts(
            self.spark, self._origin, **{**self._replacements, **replacements}
        )

    def latest(self, name: str) -> DataFrame:
        """Re-read the table, unless overridden, so long-running jobs avoid stale file listings."""
        return (
            self._replacements[name] if name in self._replacements else self._read(name)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up newly added files."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._origin.startswith(_ERP):
            raise ValueError("streams read the extracts, not the ERP's own tables")
        if self._origin.startswith(_CATALOG):
            return reader.table(self._catalog_name(name))
        path = self._path(name)
        if Location(self.spark, path).is_file():
            # File streams require a folder or a glob, so match a single file with a glob.
            path = f"{self._origin}/{{{name}}}.parquet"
        return reader.schema(SCHEMAS[name]).parquet(path)

    def _read(self, name: str) -> DataFrame:
        if self._origin.startswith(_ERP):
            return erp.assemble_extract(
                name, lambda table: self.spark.table(self._catalog_name(table))
            )
        if self._origin.startswith(_CATALOG):
            return self.spark.table(self._catalog_name(name))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self._origin}/{name}.parquet"

    def _catalog_name(self, name: str) -> str:
        return f"{self._origin.partition(':')[2]}.{name}"
