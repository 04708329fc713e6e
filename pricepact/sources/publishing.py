"""Publish tables atomically, so readers always see a complete version.

    <root>/<table>/data-<n % 3>/        Parquet files for version n
    <root>/<table>/live/<n>-<label>     empty commit marker, created once the row count is verified

Readers use the highest version number in `live`. Each version is written alongside the live one and
committed by creating a single marker file, so the table is always available and no atomic rename is
needed. Rotating through three data folders bounds storage and retains the previous version for
in-flight readers. A table must have only one writer at a time.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import parse_qsl, urlencode

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from pricepact.sources.filesystem import Location

_DATA_FOLDERS = 3
_log = logging.getLogger(__name__)


class NotPublished(LookupError):
    """Raised when a required table has never been published."""


class IncompleteWriteError(OSError):
    """Raised when a staged version's row count differs from the number of rows written."""


class Version(NamedTuple):
    """A published version; `tags` record other dependencies and are encoded in the marker name."""

    number: int
    label: str
    tags: dict[str, str]


class TableStore:
    """Manages the published tables under a root folder.

    If `database` is set, publishing a table also points a catalog view of the same name at the new
    version, so it can be queried with plain SQL.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def publish(
        self,
        name: str,
        df: DataFrame,
        label: str = "",
        tags: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Publish `df` as the table's live version and return it as read back from storage."""
        with self.staging(name, df, label, tags) as staged_df:
            return staged_df

    @contextmanager
    def staging(
        self,
        name: str,
        df: DataFrame,
        label: str = "",
        tags: Mapping[str, str] | None = None,
    ) -> Iterator[DataFrame]:
        """Stage a version, verify its row count, yield it for validation and commit on success.

        If validation raises, the staged version is deleted. Files left by a killed writer are
        overwritten by the next publish, which uses the same folder.
        """
        live = self.live(name)
        number = live.number + 1 if live else 0
        folder = self._folder(name, number)
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.mode(
            "overwrite"
        ).parquet(folder)
        try:
            staged_df = self.spark.read.schema(df.schema).parquet(folder)
            if (row_count := staged_df.count()) != observation.get["rows"]:
                raise IncompleteWriteError(
                    f"{name}: wrote {observation.get['rows']} rows, but read {row_count}"
                )
            yield staged_df
        except Exception:
            Location(self.spark, folder).discard()
            raise
        marker = f"{number:08d}-{label}" + (f"&{urlencode(tags)}" if tags else "")
        Location(self.spark, f"{self.root}/{name}/live/{marker}").create_empty()
        _log.info(
            "%s: version %d (%s) is live with %d rows", name, number, label, row_count
        )
        self.update_view(name)

    def update_view(self, name: str) -> None:
        """Point the table's catalog view at the live version, if a database is configured."""
        if self.database:
            folder = Location(
                self.spark, self._folder(name, self.live(name).number)
            ).uri()
            view = f"{self.database}.{name}"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{folder}`"
            )

    def read(self, name: str) -> DataFrame:
        """Read the table's live version."""
        live = self.live(name)
        if live is None:
            raise NotPublished(f"table {name} has not been published in {self.root}")
        return self.spark.read.parquet(self._folder(name, live.number))

    def label(self, name: str) -> str | None:
        """Return the live version's label, such as its run day, or None if unpublished."""
        live = self.live(name)
        return live.label if live else None

    def live(self, name: str) -> Version | None:
        """Return the latest committed version, or None if the table is unpublished."""
        versions = []
        for marker in Location(self.spark, f"{self.root}/{name}/live").names():
            number, _, suffix = marker.partition("-")
            label, _, tags = suffix.partition("&")
            if number.isdigit():
                versions.append(
                    Version(int(number), label, dict(parse_qsl(tags, True)))
                )
        return max(versions, key=lambda version: version.number, default=None)

    def _folder(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/data-{number % _DATA_FOLDERS}"
