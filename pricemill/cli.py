"""Command-line interface with one subcommand per job. Exits with code 0 on success and 1 on failure."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from pricemill.commands import COMMANDS, STREAMS, CommandContext
from pricemill.conventions import NATIONAL
from pricemill.jobs.daily import TASKS
from pricemill.jobs.reports import write_reports
from pricemill.plans.catalog import all_queries
from pricemill.session import build_session
from pricemill.sources.published import PANEL_TABLES
from pricemill.sources.warehouse import WRITE_MODES
from pricemill.tables import SERIES_COLUMNS

logger = logging.getLogger(__name__)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


_KEY_VALUE_OPTION = {"type": _parse_key_value, "action": "append", "default": []}
_SOURCE_OPTION = {"required": True, "help": "folder of the published files"}

# Argument definitions, keyed by the argument group names that commands declare.
_ARGUMENTS = {
    "source": {
        "--source": _SOURCE_OPTION,
        "--file": {
            **_KEY_VALUE_OPTION,
            "metavar": "TABLE=PATH",
            "help": "where a table lies, if not at TABLE.parquet",
        },
    },
    "states": {
        "--states": {
            "help": "Parquet file of the state dimension (default: the built-in list)"
        }
    },
    "warehouse": {
        "--warehouse": {"required": True, "help": "root folder of the warehouse"},
        "--prefix": {
            "default": "",
            "help": "put before the names of its catalog databases",
        },
    },
    "optional_backups": {
        "--backups": {"help": "root of the backup store; backup is off without it"},
        "--day": {"type": date.fromisoformat, "help": "the run's day (default: today)"},
    },
    "backups": {"--backups": {"required": True, "help": "root of the backup store"}},
    "strict": {
        "--strict": {"action": "store_true", "help": "fail on data-quality findings"}
    },
    "layer": {"layer": {"choices": ("staging", "mart")}},
    "tables": {
        "--table": {
            "action": "append",
            "metavar": "LAYER.TABLE",
            "help": "only this table; may be repeated",
        }
    },
    "lookup": {
        "table": {"choices": SERIES_COLUMNS},
        "--period": {
            "type": date.fromisoformat,
            "nargs": 2,
            "metavar": ("FIRST", "LAST"),
        },
        "--state": {},
        "--division": {},
    },
    "load": {
        "--granularity": {"choices": PANEL_TABLES, "default": "2d"},
        "--mode": {"choices": WRITE_MODES, "default": "replace"},
    },
    "tasks": {
        "--task": {"choices": TASKS, "help": "run only this task"},
        "--retry-delay": {"type": float, "default": 300, "metavar": "SECONDS"},
    },
    "as_of": {
        "--as-of": {"type": date.fromisoformat, "required": True, "metavar": "DAY"}
    },
    "key_prefix": {
        "--key-prefix": {"default": "", "help": "list only keys that start with this"}
    },
    "national": {
        "--national": {"default": NATIONAL, "help": "state name of the whole country"}
    },
    "database": {
        "--url": {"required": True, "help": "JDBC URL"},
        "--option": {
            **_KEY_VALUE_OPTION,
            "metavar": "KEY=VALUE",
            "help": "option of Spark's JDBC connector",
        },
    },
    "stream": {
        "stream": {"choices": STREAMS},
        "--interval": {
            "help": "keep looking for files, say every '5 minutes' (default: catch up and end)"
        },
        "--files-per-batch": {"type": int},
    },
    "query": {
        "query": {
            "choices": all_queries(),
            "metavar": "NAME",
            "help": "one of the queries below",
        },
        "--source": _SOURCE_OPTION,
        "--param": {
            **_KEY_VALUE_OPTION,
            "metavar": "NAME=VALUE",
            "help": "a parameter of the query, like top=10",
        },
    },
    "common": {
        "--master": {"help": "Spark master (default: as configured, or this machine)"},
        "--output": {
            "help": "write results to new Parquet folders below this one instead of showing them"
        },
        "--rows": {"type": int, "default": 50, "help": "rows to show of each result"},
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricemill", description="A price-index warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arg_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_group in (*arg_groups, "common"):
            for flag, settings in _ARGUMENTS[arg_group].items():
                subparser.add_argument(flag, **settings)
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    subparsers.choices["query"].epilog = "\n".join(
        f"{name:29}{query.__doc__}" for name, query in all_queries().items()
    )
    return parser


def _show_results(
    results: Mapping[str, DataFrame], options: argparse.Namespace
) -> None:
    if options.output:
        write_reports(results, options.output)
        return
    for name, df in results.items():
        print(name)
        df.show(options.rows, truncate=110)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricemill").setLevel(logging.INFO)
    handler, _ = COMMANDS[options.command]
    try:
        if results := handler(CommandContext(build_session(options.master), options)):
            _show_results(results, options)
    except Exception:
        logger.exception("Command %s failed", options.command)
        return 1
    return 0
