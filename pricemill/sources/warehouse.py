"""The warehouse: three catalog databases of Parquet tables under one root folder."""

import io
import logging
import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricemill.session import make_scratch_path, get_shuffle_partitions, create_local_df
from pricemill.sources.clustered import create_clustered_writer
from pricemill.sources.deltas import DeltaStore, MergeRule
from pricemill.sources.files import (
    Location,
    Summary,
    write_and_count,
    write_and_summarize,
)
from pricemill.sources.replacing import (
    REPLACED_DIR,
    recover_interrupted_replacements,
    replace_folder,
    replace_parquet,
    sign,
)
from pricemill.tables import (
    TABLE_DEFINITIONS,
    LAYERS,
    LOAD_LOG,
    get_layer,
    get_short_name,
)

logger = logging.getLogger(__name__)

WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

# Always write a _SUCCESS marker on commit, regardless of the cluster default.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_TABLE_NAME = re.compile(rf"({'|'.join(LAYERS)})\.[a-z][a-z0-9_]*")


class MissingTableError(LookupError):
    """Raised when a job requires a table that no upstream job has written."""


class Warehouse:
    """Manages tables named ``<layer>.<table>`` and stored in ``<root>/<layer>.db/<table>``.

    Databases are named ``<prefix><layer>``, so several warehouses can share a catalog. A table missing from the
    catalog is registered from its folder on first use; jobs can therefore run in separate applications even
    without a metastore. Only the audit log supports concurrent writers.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(
                f"A prefix consists of lower-case letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.root = Location.of(spark, root)
        self.prefix = prefix
        self._open_layers: set[str] = set()
        self._summaries: dict[str, Summary] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse in the cluster's shared folder."""
        return cls(
            spark,
            make_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def catalog_name(self, table: str) -> str:
        """Return the qualified name of ``table`` for use in SQL."""
        if not _TABLE_NAME.fullmatch(table):
            raise ValueError(f"Not a <layer>.<table> name: {table!r}")
        return self.prefix + table

    def folder(self, table: str) -> Location:
        """Return the storage location of ``table``."""
        return self._layer_folder(get_layer(table)) / get_short_name(
            self.catalog_name(table)
        )

    def side_folder(self, table: str, purpose: str) -> Location:
        """Return a location for auxiliary metadata of ``table``, which is dropped together with its layer."""
        return (
            self._layer_folder(get_layer(table))
            / f"_{purpose}/{get_short_name(self.catalog_name(table))}"
        )

    def layers(self) -> list[str]:
        """List the existing layers."""
        return [layer for layer in LAYERS if self._open_layer(layer)]

    def tables(self, layer: str) -> list[str]:
        """List a layer's tables in the catalog, first registering any that exist only in storage."""
        if not self._open_layer(layer):
            return []
        for name in self._layer_folder(layer).child_names():
            if _TABLE_NAME.fullmatch(f"{layer}.{name}"):
                self.exists(f"{layer}.{name}")
        catalog_rows = self.spark.sql(f"SHOW TABLES IN {self.prefix}{layer}").collect()
        return sorted(
            f"{layer}.{row.tableName}" for row in catalog_rows if not row.isTemporary
        )

    def exists(self, table: str) -> bool:
        """Return whether ``table`` exists, registering it if it was fully written but is not in the catalog."""
        name = self.catalog_name(table)
        if not self._open_layer(get_layer(table)):
            return False
        if self.spark.catalog.tableExists(name):
            return True
        folder = self.folder(table)
        recover_interrupted_replacements(folder.parent)
        if not ((folder / "_SUCCESS").exists() and folder.holds_data()):
            return False
        if deltas := DeltaStore(folder):
            query = deltas.view(self.spark.read.parquet(folder.uri).schema)
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")
        else:
            self.link(table, folder.uri)
        return True

    def read(self, table: str) -> DataFrame:
        """Read a table, raising ``MissingTableError`` if it does not exist."""
        if not self.exists(table):
            raise MissingTableError(f"Table {table} does not exist in {self.root.uri}")
        return self.spark.table(self.catalog_name(table))

    def summary(self, table: str) -> Summary:
        """Return a table's row count and latest date, from cached write metrics or a single column-pruned scan."""
        if table in self._summaries:
            return self._summaries[table]
        return Summary.of(self.read(table))

    def write(
        self,
        table: str,
        df: DataFrame,
        mode: str = "replace",
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        is_clustered: bool = False,
        buckets: int | None = None,
    ) -> int:
        """Write ``df`` to ``table`` and return the row count.

        ``replace`` swaps in the new data and schema only after the write completes, so ``df`` may be derived from
        the table itself. ``append`` adds rows and ``fail`` raises if the table exists. ``bucket_by`` hashes rows
        into ``buckets`` files (default: the shuffle partition count), each sorted by ``sort_by``.
        ``is_clustered`` skips the sort when ``df`` is read from a table with the same clustered layout.
        """
        if mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown mode {mode!r}; choose from {', '.join(WRITE_MODES)}"
            )
        name = self.catalog_name(table)
        folder = self.folder(table)
        self._open_layer(get_layer(table), create=True)
        self._summaries.pop(table, None)
        # Leftovers from an incomplete first write do not count as a table and must not block the next write.
        if mode == "replace" or not (self.exists(table) or folder.holds_data()):
            self._summaries[table] = self._replace(
                table, df, partition_by, bucket_by, sort_by, is_clustered, buckets
            )
            row_count = self._summaries[table].row_count
        else:
            sign(folder)
            options = {
                "mode": WRITE_MODES[mode],
                "partitionBy": list(partition_by),
                "path": folder.uri,
            }
            row_count = write_and_count(
                df,
                lambda observed_df: observed_df.write.saveAsTable(
                    name, "parquet", **options
                ),
            )
            # A streaming micro-batch runs in its own session, so this session needs a refresh to see its writes.
            self.spark.catalog.refreshTable(name)
        logger.info("Wrote %d rows to %s", row_count, table)
        return row_count

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and read it back."""
        self.write(table, df)
        return self.read(table)

    def append_delta(self, table: str, changes_df: DataFrame, rule: MergeRule) -> int:
        """Append a delta without rewriting the table and return its row count. The catalog entry becomes a view."""
        deltas = DeltaStore(self.folder(table))
        self._summaries.pop(table, None)
        if not deltas:
            self._forget(table)
        row_count = deltas.append(changes_df, rule)
        self.exists(table)
        return row_count

    def append_file(self, table: str, arrow_table: pa.Table) -> None:
        """Append a small Arrow table as a separate Parquet file. Safe for concurrent writers."""
        folder, buffer = self.folder(table), io.BytesIO()
        pq.write_table(arrow_table, buffer)
        sign(folder)
        temp_file = folder.new_child("_")
        temp_file.write_bytes(buffer.getvalue())
        temp_file.move_to(folder / f"part{temp_file.name}.parquet")
        self._summaries.pop(table, None)
        if not (folder / "_SUCCESS").exists():
            (folder / "_SUCCESS").write_text()
        if self.exists(table):
            self.spark.catalog.refreshTable(self.catalog_name(table))

    def replace_partition(
        self, table: str, df: DataFrame, column: str, value: int
    ) -> int:
        """Make ``rows`` one partition of ``table``, without listing the others; return their number."""
        name = self.catalog_name(table)
        partition = f"{column}={value}"
        self._summaries.pop(table, None)
        sign(self.folder(table))
        summary = replace_parquet(self.folder(table) / partition, df)
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({partition})")
        return summary.row_count

    def create(self, table: str, df: DataFrame | None = None) -> None:
        """Create or replace a table with its declared schema, either empty or populated from ``df``."""
        definition = TABLE_DEFINITIONS[table]
        folder = self.folder(table)
        df = create_local_df(self.spark, [], definition.schema) if df is None else df
        typed_df = df.selectExpr(
            *(f"CAST({field.name} AS {field.type})" for field in definition.fields)
        )

        def write_and_unregister(staging_dir: Location) -> None:
            # Even without rows, the file records the schema for applications that start with an empty catalog.
            typed_df.write.options(**_WRITE_OPTIONS).parquet(staging_dir.uri)
            self._forget(table)

        self._open_layer(get_layer(table), create=True)
        self._summaries.pop(table, None)
        replace_folder(folder, write_and_unregister)
        self._declare(table, folder.uri)

    def link(self, table: str, path: str) -> None:
        """Register existing Parquet files as ``table`` without copying them."""
        name = self.catalog_name(table)
        self._open_layer(get_layer(table), create=True)
        if table == LOAD_LOG:
            # The audit log has a fixed schema, and its column defaults are not stored in its files.
            self._declare(table, path)
            return
        self._register(table, path)
        description = self.spark.sql(f"DESCRIBE TABLE {name}").collect()
        if any(row.col_name == "# Partition Information" for row in description):
            self.spark.catalog.recoverPartitions(name)

    def mark(self, table: str, marker: str) -> None:
        """Add a lineage marker recording what a table was built from. Replacing the table clears its markers."""
        sign(self.folder(table))
        (self.folder(table) / "_marks" / marker).write_text()

    def marks(self, table: str) -> list[str]:
        """Return the markers added since the table was last replaced, or an empty list if it does not exist."""
        return (self.folder(table) / "_marks").child_names()

    def recreate_layer(self, layer: str) -> None:
        """Drop a layer's database and recreate it empty. Its files are backed up like those of a replaced table."""
        if self._open_layer(layer):
            folder = self._layer_folder(layer)
            if folder.exists():
                folder.move_to(
                    self.root / REPLACED_DIR / f"{folder.name}@{uuid.uuid4().hex}"
                )
            self.spark.sql(f"DROP DATABASE {self.prefix}{layer} CASCADE")
            self._open_layers.remove(layer)
            self._summaries.clear()
        self._open_layer(layer, create=True)

    def _replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        bucket_by: Sequence[str],
        sort_by: Sequence[str],
        is_clustered: bool,
        buckets: int | None,
    ) -> Summary:
        name, folder, buckets = (
            self.catalog_name(table),
            self.folder(table),
            buckets or get_shuffle_partitions(self.spark),
        )

        def write_files(observed_df: DataFrame, staging_dir: Location) -> None:
            if bucket_by:
                # Spark supports bucketing only through saveAsTable.
                writer = observed_df.repartition(buckets, *bucket_by).write.bucketBy(
                    buckets, *bucket_by
                )
                temp_table = f"{name}_{uuid.uuid4().hex}"
                writer.sortBy(*sort_by or bucket_by).saveAsTable(
                    temp_table, "parquet", path=staging_dir.uri, **_WRITE_OPTIONS
                )
                self.spark.sql(f"DROP TABLE {temp_table}")
            else:
                writer = create_clustered_writer(
                    table, observed_df, is_clustered
                ).partitionBy(*partition_by)
                writer.options(**_WRITE_OPTIONS).parquet(staging_dir.uri)

        def write_and_unregister(staging_dir: Location) -> Summary:
            summary = write_and_summarize(
                df, lambda observed_df: write_files(observed_df, staging_dir)
            )
            self._forget(table)
            return summary

        summary = replace_folder(folder, write_and_unregister)
        layout_ddl = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        if bucket_by:
            bucket_columns = ", ".join(bucket_by)
            sort_columns = ", ".join(sort_by or bucket_by)
            layout_ddl = f"CLUSTERED BY ({bucket_columns}) SORTED BY ({sort_columns}) INTO {buckets} BUCKETS"
        self._register(table, folder.uri, df.schema.toNullable().toDDL(), layout_ddl)
        if partition_by:
            self.spark.catalog.recoverPartitions(name)
        return summary

    def _forget(self, table: str) -> None:
        """Unregister a table, keeping its files, before its folder changes. After a crash, it is re-registered."""
        name = self.catalog_name(table)
        if self.spark.catalog.tableExists(name):
            object_type = (
                "VIEW"
                if self.spark.catalog.getTable(name).tableType == "VIEW"
                else "TABLE"
            )
            self.spark.sql(f"DROP {object_type} {name}")

    def _layer_folder(self, layer: str) -> Location:
        if layer not in LAYERS:
            raise ValueError(
                f"Unknown layer {layer!r}; choose from {', '.join(LAYERS)}"
            )
        return self.root / f"{layer}.db"

    def _open_layer(self, layer: str, create: bool = False) -> bool:
        """Return whether the layer exists, ensuring that its database is registered and belongs to this warehouse."""
        if layer in self._open_layers:
            return True
        database = self.prefix + layer
        folder = self._layer_folder(layer)
        if self.spark.catalog.databaseExists(database):
            db_location = Location.of(
                self.spark,
                unquote(self.spark.catalog.getDatabase(database).locationUri),
            )
            if db_location != folder:
                raise ValueError(
                    f"Database {database} belongs to {db_location.uri}; choose another prefix"
                )
        elif create or folder.exists():
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} COMMENT :comment LOCATION :folder",
                {"comment": LAYERS[layer], "folder": folder.uri},
            )
        else:
            return False
        self._open_layers.add(layer)
        return True

    def _declare(self, table: str, path: str) -> None:
        self._register(
            table,
            path,
            ", ".join(field.ddl for field in TABLE_DEFINITIONS[table].fields),
        )

    def _register(
        self, table: str, path: str, schema_ddl: str = "", layout_ddl: str = ""
    ) -> None:
        """Register an external table. Without ``schema_ddl``, the schema is inferred from the files."""
        table_ddl = (
            f"{self.catalog_name(table)} ({schema_ddl})"
            if schema_ddl
            else self.catalog_name(table)
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_ddl} USING parquet {layout_ddl} COMMENT :comment LOCATION :path",
            {
                "comment": (
                    TABLE_DEFINITIONS[table].comment
                    if table in TABLE_DEFINITIONS
                    else ""
                ),
                "path": path,
            },
        )
