"""Batch and streaming readers for the publisher's files in the landing folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pricemill.conventions import PANEL_COLUMNS
from pricemill.operators.panel import normalize_panel, require_columns, union_with_label
from pricemill.sources.files import Location, read_parquet
from pricemill.tables import TABLE_DEFINITIONS, LOAD_LOG

# Source table for the panel at each granularity: two-, three- and four-digit codes.
PANEL_TABLES = {"2d": "cpi_data", "3d": "cpi_data_3d", "4d": "cpi_data_4d"}

STREAM_SCHEMAS = {
    "cpi_releases": (
        "release_id bigint, published_at timestamp_ntz, state string, date string, division string,"
        " index double, note string"
    ),
    "cpi_snapshots": "snapshot_date date, state string, date date, division string, index double",
    "cpi_snapshot_marks": "snapshot_date date",
    "load_metadata": TABLE_DEFINITIONS[LOAD_LOG].schema,
}


class Source:
    """Source tables in ``folder``, each a Parquet file or folder named ``<table>.parquet``.

    ``path_overrides`` maps a table to a different path under the folder. Missing or unreadable files raise an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        path_overrides: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = dict(path_overrides or {})

    def path(self, table: str) -> str:
        """Return the expected path of a table."""
        return f"{self.folder}/{self._files.get(table, f'{table}.parquet')}"

    def has(self, table: str) -> bool:
        """Return whether a table has been published."""
        return Location.of(self.spark, self.path(table)).exists()

    def read(self, table: str) -> DataFrame:
        """Read a table exactly as it was published."""
        return read_parquet(self.spark, self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, using its declared schema."""
        path = self.path(table)
        location = Location.of(self.spark, path)
        if location.exists() and not location.is_folder():
            # A file stream requires a folder or a glob pattern, so match a single file with a glob.
            parent, _, name = path.rpartition("/")
            path = f"{parent}/{{{name}}}"
        reader = self.spark.readStream.schema(STREAM_SCHEMAS[table])
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(path)

    def panel(self, granularity: str = "2d") -> DataFrame:
        """Read the index panel, validating its required columns and casting their types."""
        if granularity not in PANEL_TABLES:
            raise ValueError(
                f"Unknown granularity {granularity!r}; choose from {', '.join(PANEL_TABLES)}"
            )
        return normalize_panel(self.read(PANEL_TABLES[granularity]))

    def all_panels(self) -> DataFrame:
        """Return the union of all panels, labeled by granularity."""
        return union_with_label(
            {name: self.panel(name).select(*PANEL_COLUMNS) for name in PANEL_TABLES},
            "granularity",
        )

    def snapshots(self) -> DataFrame:
        """Read the dated full snapshots of the panel."""
        return normalize_panel(
            require_columns(self.read("cpi_snapshots"), ["snapshot_date"])
        )

    def categories(self) -> DataFrame:
        """Read the category lookup table, including all hierarchy levels."""
        return self.read("categories")

    def states(self) -> DataFrame:
        """Read the state dimension."""
        return self.read("states")

    def releases(self) -> DataFrame:
        """Read the release feed of individual figures, leaving dates unparsed."""
        return self.read("cpi_releases")

    def load_log(self) -> DataFrame:
        """Read an exported audit log."""
        return self.read("load_metadata")

    def households(self) -> DataFrame:
        """Read the household income table."""
        return self.read("household_income")
