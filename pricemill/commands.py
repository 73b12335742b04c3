"""Handlers for the CLI commands."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricemill.jobs import backup, daily, extract, layers, reports, transform
from pricemill.jobs.conform import conform_tables
from pricemill.jobs.incremental import incremental_refresh
from pricemill.jobs.merge import compact_tables
from pricemill.jobs.publish import PUBLISHED, publish_tables
from pricemill.jobs.refresh import Refresh, full_refresh
from pricemill.jobs.series_marts import build_series_marts
from pricemill.operators.load_log import compute_load_freshness, get_load_history
from pricemill.plans.catalog import run_query
from pricemill.sources.audit import load_raw
from pricemill.sources.backups import BackupStore
from pricemill.sources.clustered import lookup
from pricemill.sources.deltas import DeltaStore
from pricemill.sources.jdbc import Database
from pricemill.sources.published import PANEL_TABLES, Source
from pricemill.sources.seed import default_states
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming.monitor import stream_daily_loads
from pricemill.streaming.releases import (
    stream_released_figures,
    stream_inflation_board,
    ingest_releases,
)
from pricemill.streaming.runner import TriggerConfig
from pricemill.streaming.snapshots import stream_snapshots
from pricemill.tables import LOAD_LOG, MARTS, RAW_PANEL, STAGED_PANEL

STREAMS = {
    "snapshots": stream_snapshots,
    "releases": ingest_releases,
    "figures": stream_released_figures,
    "inflation": stream_inflation_board,
    "loads": stream_daily_loads,
}


@dataclass
class CommandContext:
    """A command's Spark session and parsed options, with resources lazily created from those options."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def source(self) -> Source:
        return Source(self.spark, self.options.source, dict(self.options.file))

    @cached_property
    def states(self) -> DataFrame:
        return (
            self.spark.read.parquet(self.options.states)
            if self.options.states
            else default_states(self.spark)
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.prefix)

    @cached_property
    def backups(self) -> BackupStore | None:
        return (
            BackupStore(self.spark, self.options.backups)
            if self.options.backups
            else None
        )

    @cached_property
    def refresh(self) -> Refresh:
        run_date = self.options.day or date.today()
        return Refresh(
            self.source, self.warehouse, self.backups, run_date, self.options.strict
        )


Results = dict[str, DataFrame] | None
Handler = Callable[[CommandContext], Results]

# Maps each command name to its handler and required argument groups.
COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def _register_command(name: str, *arg_groups: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = (handler, arg_groups)
        return handler

    return register


@_register_command("init", "states", "warehouse")
def _init(run: CommandContext) -> Results:
    """Drop and recreate all three layers, and seed the state dimension."""
    layers.initialize(run.warehouse, run.states)
    return {"tables": layers.describe_catalog(run.warehouse)}


@_register_command("reset", "layer", "states", "warehouse")
def _reset(run: CommandContext) -> None:
    """Clear the staging or mart layer without affecting the other layers."""
    if run.options.layer == "staging":
        layers.reset_staging(run.warehouse, run.states)
    else:
        layers.reset_marts(run.warehouse)


@_register_command("refresh", "source", "warehouse", "optional_backups", "strict")
def _refresh(run: CommandContext) -> Results:
    """Extract, load, stage, build the marts and back up."""
    return {"outputs": full_refresh(run.refresh)}


@_register_command(
    "daily", "source", "warehouse", "optional_backups", "strict", "tasks"
)
def _daily(run: CommandContext) -> Results:
    """Run or resume the daily refresh as separate tasks with retries."""
    daily_run = daily.DailyRun(
        run.refresh, retry_delay=timedelta(seconds=run.options.retry_delay)
    )
    return {
        "tasks": (
            daily_run.run_task(run.options.task)
            if run.options.task
            else daily_run.run()
        )
    }


@_register_command("extract", "source", "warehouse")
def _extract(run: CommandContext) -> None:
    """Snapshot the panel and the category dictionary, and overwrite both raw tables."""
    extract.extract_and_load(run.source, run.warehouse)


@_register_command("load", "source", "warehouse", "load")
def _load(run: CommandContext) -> None:
    """Load one published panel directly into its raw table."""
    granularity = run.options.granularity
    load_raw(
        run.warehouse,
        f"raw.{PANEL_TABLES[granularity]}",
        run.source.panel(granularity),
        run.options.mode,
    )


@_register_command("stage", "warehouse", "strict")
def _stage(run: CommandContext) -> None:
    """Rebuild the staging tables from the raw tables and validate them."""
    transform.build_staging(run.warehouse, run.options.strict)


@_register_command("marts", "warehouse", "strict")
def _marts(run: CommandContext) -> None:
    """Rebuild the three marts from the staging tables."""
    transform.build_marts(run.warehouse, strict=run.options.strict)


@_register_command("series", "warehouse")
def _series(run: CommandContext) -> None:
    """Rebuild the per-state time series marts from the raw panel."""
    build_series_marts(run.warehouse, transform.read_raw_panel(run.warehouse))


@_register_command("conform", "warehouse", "tables")
def _conform(run: CommandContext) -> None:
    """Write schema-conformed copies of the staged panel and the marts, and quarantine rejected rows."""
    conform_tables(run.warehouse, run.options.table or (STAGED_PANEL, *MARTS))


@_register_command("lookup", "lookup", "warehouse")
def _lookup(run: CommandContext) -> Results:
    """Look up rows by period, state or division without a full table scan."""
    options = run.options
    return {
        "found": lookup(
            run.warehouse.read(options.table),
            options.period,
            options.state,
            options.division,
        )
    }


@_register_command("merge", "source", "warehouse")
def _merge(run: CommandContext) -> None:
    """Merge the release feed into the current panel, staging and the marts."""
    if not run.warehouse.exists(RAW_PANEL):
        extract.extract_and_load(run.source, run.warehouse)
    layers.sync_states(run.warehouse, run.source)
    incremental_refresh(run.warehouse, run.source.releases())


@_register_command("compact", "warehouse", "tables")
def _compact(run: CommandContext) -> Results:
    """Compact the deltas appended by merges and streaming jobs into their base tables."""
    warehouse = run.warehouse
    all_tables = (
        table for layer in warehouse.layers() for table in warehouse.tables(layer)
    )
    tables = run.options.table or [
        table for table in all_tables if DeltaStore(warehouse.folder(table))
    ]
    return {"compaction": compact_tables(warehouse, tables)}


@_register_command("follow", "stream", "source", "warehouse")
def _run_stream(run: CommandContext) -> Results:
    """Run a streaming job on files arriving in the source directory."""
    trigger = TriggerConfig(run.options.files_per_batch, run.options.interval)
    return {
        run.options.stream: STREAMS[run.options.stream](
            run.source, run.warehouse, trigger
        )
    }


@_register_command("backup", "warehouse", "optional_backups")
def _backup(run: CommandContext) -> Results:
    """Copy the latest snapshots to the backup directories for the run date."""
    uploads = backup.back_up_snapshots(run.warehouse, run.backups, run.options.day)
    return {"manifest": backup.manifest(run.spark, backup.require_success(uploads))}


@_register_command("backups", "backups", "key_prefix")
def _list_backups(run: CommandContext) -> Results:
    """List the objects in the backup store."""
    return {"objects": run.backups.objects(run.options.key_prefix).orderBy("key")}


@_register_command("restore", "warehouse", "backups", "as_of")
def _restore(run: CommandContext) -> None:
    """Restore the raw panel from the latest backup on or before a given date."""
    if backup.restore_panel(run.warehouse, run.backups, run.options.as_of) is None:
        raise LookupError(f"There is no backup up to {run.options.as_of}")


@_register_command("publish", "warehouse", "database", "tables")
def _publish(run: CommandContext) -> Results:
    """Overwrite the raw, staging and mart tables in a relational database."""
    database = Database(run.options.url, dict(run.options.option))
    return {
        "published": publish_tables(
            run.warehouse, database, run.options.table or PUBLISHED
        )
    }


@_register_command("tables", "warehouse")
def _list_tables(run: CommandContext) -> Results:
    """List the warehouse's tables with their columns and sizes."""
    return {"tables": layers.describe_catalog(run.warehouse)}


@_register_command("validate", "warehouse")
def _validate(run: CommandContext) -> Results:
    """Show table row counts and the latest month after a completed refresh."""
    return {"validation": layers.validate_warehouse(run.warehouse)}


@_register_command("constraints", "warehouse")
def _check_constraints(run: CommandContext) -> Results:
    """Count the stored rows that violate a declared constraint."""
    return {
        "violations": layers.check_constraints(run.warehouse).orderBy(
            "violations", ascending=False
        )
    }


@_register_command("history", "warehouse")
def _history(run: CommandContext) -> Results:
    """Show the latest load attempts and the freshness of each raw table."""
    load_log_df = run.warehouse.read(LOAD_LOG)
    return {
        "load_history": get_load_history(load_log_df),
        "load_freshness": compute_load_freshness(load_log_df),
    }


@_register_command("explore", "warehouse")
def _explore(run: CommandContext) -> Results:
    """Report on the raw layer."""
    return reports.build_raw_layer_reports(run.warehouse)


@_register_command("overview", "warehouse", "national")
def _overview(run: CommandContext) -> Results:
    """Show the headline figures and the data for the two overview charts."""
    return reports.build_headline_reports(
        transform.read_raw_panel(run.warehouse), run.options.national
    )


@_register_command("view", "warehouse")
def _view(run: CommandContext) -> Results:
    """Show the four standard mart reports."""
    return reports.build_mart_layer_reports(run.warehouse)


@_register_command("query", "query")
def _query(run: CommandContext) -> Results:
    """Run a predefined query on the published files."""
    name = run.options.query
    return {
        name: run_query(run.spark, name, run.options.source, dict(run.options.param))
    }
