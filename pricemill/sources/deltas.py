"""Merge-on-read deltas, stored as small Parquet folders inside a table, and the view that applies them.

Appending a delta rewrites no existing file. Reads check the base rows against a Bloom filter of the delta keys, so
only rows that may have changed are shuffled and merged, even when the deltas are too large to broadcast.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pricemill.operators.releases import LATEST_FIGURE_AGGREGATES
from pricemill.operators.sieve import quote_identifier, build_bloom_filter_queries
from pricemill.sources.files import Location
from pricemill.sources.replacing import replace_parquet, sign


@dataclass(frozen=True)
class MergeRule:
    """Merge semantics: for each key, rows from the latest delta replace all earlier rows. Keys must be non-null.

    With ``of_figures``, the latest figure is kept instead, regardless of which delta contains it.
    """

    keys: Sequence[str]
    of_figures: bool = False


class DeltaStore:
    """The deltas of the table in ``folder``. They are dropped with the folder when the table is replaced."""

    def __init__(self, folder: Location) -> None:
        self._table = folder
        self._rule = folder / "_merged/rule.json"
        self.folder = folder / "_merged/deltas"

    def __len__(self) -> int:
        return sum(name.startswith("delta=") for name in self.folder.child_names())

    def append(self, changes_df: DataFrame, rule: MergeRule) -> int:
        """Append a delta atomically and return its row count."""
        sign(self._table)
        delta_id = len(self)
        if delta_id == 0:
            self._rule.write_text(json.dumps(asdict(rule)))
        return replace_parquet(self.folder / f"delta={delta_id}", changes_df).row_count

    def view(self, schema: StructType) -> str:
        """Build the SQL query that merges the deltas into the base table, whose files have ``schema``."""
        rule = MergeRule(**json.loads(self._rule.read_text()))
        base_table, delta_table = (
            f"parquet.{quote_identifier(folder.uri)}"
            for folder in (self._table, self.folder)
        )
        columns, keys = (
            ", ".join(map(quote_identifier, names))
            for names in (schema.names, rule.keys)
        )
        candidate_sql, unaffected_sql = build_bloom_filter_queries(
            base_table, delta_table, schema, rule.keys
        )
        if rule.of_figures:
            # Keys are unique within each delta, so partial aggregation before the shuffle would only add a sort.
            versions_sql = f"({candidate_sql}) UNION ALL (SELECT {columns} FROM {delta_table}) DISTRIBUTE BY {keys}"
            latest_exprs = ", ".join(
                LATEST_FIGURE_AGGREGATES.get(name, quote_identifier(name))
                for name in schema.names
            )
            return f"{unaffected_sql} UNION ALL SELECT {latest_exprs} FROM ({versions_sql}) GROUP BY {keys}"
        # Use a left join because the optimizer would push an anti join below the Bloom filter.
        joined_sql = f"({candidate_sql}) LEFT JOIN (SELECT {keys}, delta FROM {delta_table}) USING ({keys})"
        unchanged_sql = f"SELECT {columns} FROM {joined_sql} WHERE delta IS NULL"
        windowed_sql = f"SELECT *, max(delta) OVER (PARTITION BY {keys}) AS last_delta FROM {delta_table}"
        return f"{unaffected_sql} UNION ALL {unchanged_sql} UNION ALL SELECT {columns} FROM ({windowed_sql}) WHERE delta = last_delta"
