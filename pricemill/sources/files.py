"""Read and write Parquet folders on any Hadoop file system."""

import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, expr, lit

from pricemill.functions.dates import nanos_to_timestamp

_NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"

# Parquet logical types for nanosecond timestamps, mapped to whether they are UTC-adjusted rather than local time.
_NANOSECOND_TYPE_IS_UTC = {
    "TIMESTAMP(NANOS,true)": True,
    "TIMESTAMP(NANOS,false)": False,
}


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed through the same Hadoop file system client that Spark uses."""

    uri: str
    _system: JavaObject = field(repr=False, compare=False)
    _path_class: JavaClass = field(repr=False, compare=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Location":
        """Resolve a path, which may be relative or lack a scheme, as Spark would."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(str(path))
        fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(fs.makeQualified(hadoop_path).toString(), fs, path_class)

    def __truediv__(self, name: str) -> "Location":
        return replace(self, uri=f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(
            self.uri.rstrip("/").rpartition("/")[0], self._system, self._path_class
        )

    def exists(self) -> bool:
        return self._system.exists(self._path())

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path())

    def child_names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if this is not a folder. Use only for small folders."""
        entries = self._system.listStatus(self._path()) if self.is_folder() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def holds_data(self) -> bool:
        """Return whether this is a folder containing anything besides marker files and uncommitted writes."""
        if not self.is_folder():
            return False
        entries = self._system.listStatusIterator(self._path())
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._path())) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str = "") -> None:
        """Write a small text file, by default an empty marker file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._system.create(self._path())) as stream:
            stream.write(content)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. ``target`` must not exist."""
        if not target.parent.exists():
            self._system.mkdirs(target.parent._path())
        if target.exists() or not self._system.rename(self._path(), target._path()):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")

    def new_child(self, prefix: str = "") -> "OwnLocation":
        """Return a unique, unused location in this folder."""
        return self.own_child(prefix + uuid.uuid4().hex)

    def own_child(self, name: str) -> "OwnLocation":
        """Return a deletable child location. The caller must ensure that the current run created it."""
        return OwnLocation((self / name).uri, self._system, self._path_class)

    def _path(self) -> JavaObject:
        return self._path_class(self.uri)


class OwnLocation(Location):
    """A location created by the current run. Only these locations may be deleted."""

    def discard(self) -> None:
        self._system.delete(self._path(), True)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, truncating nanosecond timestamps (as written by pandas) to microseconds.

    Spark can read those only as longs, and only with a session config enabled. The scan is therefore created in a
    separate session and shared through a global temp view, leaving the caller's config unchanged.
    """
    try:
        return spark.read.parquet(path)
    except Exception as error:
        if "TIMESTAMP(NANOS" not in str(error):
            raise
    nanos_session = spark.newSession()
    view_name = f"nanoseconds_{uuid.uuid4().hex}"
    nanos_session.conf.set(_NANOS_AS_LONG_CONF, "true")
    nanos_session.read.parquet(path).createGlobalTempView(view_name)
    rows = spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}")
    spark.catalog.dropGlobalTempView(view_name)
    nanos_columns = _find_nanosecond_columns(spark, rows.inputFiles()[0])
    return rows.withColumns(
        {
            name: nanos_to_timestamp(col(f"`{name}`"), is_utc)
            for name, is_utc in nanos_columns.items()
        }
    )


def _find_nanosecond_columns(spark: SparkSession, file_uri: str) -> dict[str, bool]:
    jvm = spark._jvm
    parquet = jvm.org.apache.parquet.hadoop
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file_uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, spark._jsparkSession.sessionState().newHadoopConf()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        columns = reader.getFileMetaData().getSchema().getFields()
    logical_types = {
        column.getName(): str(column.getLogicalTypeAnnotation()) for column in columns
    }
    return {
        name: _NANOSECOND_TYPE_IS_UTC[dtype]
        for name, dtype in logical_types.items()
        if dtype in _NANOSECOND_TYPE_IS_UTC
    }


class Summary(NamedTuple):
    """A table's row count and latest observation date, in days since the Unix epoch (None if it has no such date)."""

    row_count: int
    latest_day: int | None

    @classmethod
    def of(cls, rows: DataFrame) -> "Summary":
        """Compute the summary of ``rows`` in a single column-pruned scan."""
        return cls(*rows.agg(*cls.measures(rows)).first())

    @property
    def latest_date(self) -> Column:
        """The latest date as a literal, which allows predicate pushdown."""
        return date_from_unix_date(lit(self.latest_day).cast("int"))

    @staticmethod
    def measures(rows: DataFrame) -> list[Column]:
        date_columns = [
            name
            for name, dtype in rows.dtypes
            if name in ("date", "latest_date") and dtype == "date"
        ]
        date_expr = date_columns[0] if date_columns else "NULL"
        return [
            expr("count(*) AS row_count"),
            expr(f"max(unix_date({date_expr})) AS latest_day"),
        ]


def write_and_summarize(
    rows: DataFrame, write_fn: Callable[[DataFrame], None]
) -> Summary:
    """Write ``rows`` with ``write_fn`` and collect their summary as observed metrics, avoiding a second pass."""
    observation = Observation()
    write_fn(rows.observe(observation, *Summary.measures(rows)))
    return Summary(**observation.get)


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Write ``rows`` with ``write_fn`` and return the row count."""
    return write_and_summarize(rows, write_fn).row_count


def save_parquet(rows: DataFrame, path: str) -> Summary:
    """Write ``rows`` to a new Parquet folder."""
    return write_and_summarize(
        rows, lambda observed_df: observed_df.write.parquet(path)
    )
