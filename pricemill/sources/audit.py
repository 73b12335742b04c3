"""Load raw tables with an audit trail: one row in ``raw.load_metadata`` per attempt."""

import logging
import secrets
import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from pricemill.conventions import FAILED, SUCCESS
from pricemill.operators.panel import replace_nan_with_null
from pricemill.session import create_local_df, create_arrow_table
from pricemill.sources.warehouse import Warehouse
from pricemill.tables import TABLE_DEFINITIONS, LOAD_LOG, get_short_name

logger = logging.getLogger(__name__)

_APPENDING = threading.Lock()


def load_log(warehouse: Warehouse) -> DataFrame:
    """Return the audit log, or an empty DataFrame if it does not exist yet."""
    if warehouse.exists(LOAD_LOG):
        return warehouse.read(LOAD_LOG)
    return create_local_df(warehouse.spark, [], TABLE_DEFINITIONS[LOAD_LOG].schema)


def log_load(
    warehouse: Warehouse,
    name: str,
    row_count: int,
    status: str = SUCCESS,
    error: str | None = None,
    source_file: str | None = None,
) -> None:
    """Append an audit row with the current timestamp and a time-ordered ID.

    The ID is the epoch time in microseconds followed by three random digits, and each row is written as a separate
    file, so concurrent jobs need no coordination. Audit logging must not fail a successful load, so errors are
    only logged as warnings.
    """
    try:
        with _APPENDING:
            load_id = time.time_ns() // 1000 * 1000 + secrets.randbelow(1000)
            now = warehouse.spark.sql("VALUES (localtimestamp())").first()[0]
            entry = create_arrow_table(
                [(load_id, name, now, row_count, status, error, source_file)],
                TABLE_DEFINITIONS[LOAD_LOG].schema,
            )
            if (
                warehouse.exists(LOAD_LOG)
                and warehouse.read(LOAD_LOG).columns != entry.column_names
            ):
                raise ValueError(
                    f"Table {LOAD_LOG} does not have the columns of an audit log"
                )
            warehouse.append_file(LOAD_LOG, entry)
    except Exception:
        logger.warning(
            "The load of %s could not be entered in the audit log", name, exc_info=True
        )


def run_with_audit(
    warehouse: Warehouse,
    table: str,
    load: Callable[[], int],
    source_file: str | None = None,
) -> int:
    """Run ``load``, log the outcome and return its row count. Failures are logged and re-raised."""
    try:
        row_count = load()
    except Exception as error:
        log_load(
            warehouse,
            get_short_name(table),
            0,
            FAILED,
            str(error) or repr(error),
            source_file,
        )
        raise
    log_load(warehouse, get_short_name(table), row_count, source_file=source_file)
    return row_count


def load_raw(
    warehouse: Warehouse, table: str, rows: DataFrame, mode: str = "replace"
) -> int:
    """Load ``rows`` with the given write mode, replacing NaN with null, and return the row count."""
    return run_with_audit(
        warehouse,
        table,
        lambda: warehouse.write(table, replace_nan_with_null(rows), mode),
    )
