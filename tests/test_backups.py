from datetime import date

import pytest
from pricemill.plans import backups
from pricemill.session import create_local_df
from pricemill.sources.audit import load_log
from tests.compare import collect_rows, run_sql
from tests.made_up import PANEL_SCHEMA, month

DAY = date(2026, 3, 26)
NEXT_DAY = date(2026, 3, 27)


def make_panel(spark, index_level):
    return create_local_df(spark, [("A", month(0), "01", index_level)], PANEL_SCHEMA)


def test_backup_listing_has_one_row_per_date_partition(spark, awkward_dir):
    rows = collect_rows(backups.list_backup_objects(spark, awkward_dir))
    snapshot_dates = run_sql(
        awkward_dir, "SELECT DISTINCT snapshot_date FROM cpi_snapshots"
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (f"raw/cpi/date={day}/", day) for (day,) in snapshot_dates
    )
    assert all(0 < n_objects < size for _, _, n_objects, size in rows)
