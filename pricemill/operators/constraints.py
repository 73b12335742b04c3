"""Validation and enforcement of table constraints, which Parquet does not support natively."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from pricemill.functions.numeric import to_decimal
from pricemill.operators.ordering import Ordering, apply_in_group_order
from pricemill.operators.panel import all_not_null, replace_nan_with_null
from pricemill.operators.spreading import repartition_by_size
from pricemill.session import materialize
from pricemill.tables import (
    CREATED_AT,
    FIGURE_TYPE,
    FIGURE_SCALE,
    FIGURE_PRECISION,
    ID,
    Field,
    Table,
)

DUPLICATE_KEY_RULE = "repeated_key"

# The smallest absolute value that overflows the declared decimal precision after rounding.
_DECIMAL_OVERFLOW_THRESHOLD = (
    10 ** (FIGURE_PRECISION - FIGURE_SCALE) - 10**-FIGURE_SCALE / 2
)


def _build_field_rules(field: Field) -> Iterator[tuple[str, Column]]:
    label = field.label or field.name
    value = col(field.name)
    if field.required:
        yield f"null_{label}", value.isNull()
    if field.max_length:
        yield f"long_{label}", length(value) > field.max_length
    if field.type == FIGURE_TYPE:
        yield f"{label}_range", F.abs(value) >= _DECIMAL_OVERFLOW_THRESHOLD


def build_row_rules(table: Table) -> dict[str, Column]:
    """Map the name of each row-level rule to its violation condition."""
    rules: dict[str, Column] = {}
    for field in table.supplied_fields:
        for name, is_violated in _build_field_rules(field):
            rules[name] = rules[name] | is_violated if name in rules else is_violated
    return rules


def count_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the number of ``violations`` per ``rule``, including zeros. A row can violate several rules.

    For a unique key, every row after the first is a violation. Keys containing a null are never duplicates.
    Row-level rules are counted map-side, and each key needs one pass that shuffles only its own columns.
    """
    counts = (
        count_if(is_violated).alias(name)
        for name, is_violated in build_row_rules(table).items()
    )
    violations = (
        replace_nan_with_null(df).agg(*counts).unpivot([], None, "rule", "violations")
    )
    unique_keys = {DUPLICATE_KEY_RULE: table.key} | {
        f"repeated_{column}": (column,) for column in table.unique
    }
    for rule, key in unique_keys.items():
        violations = violations.union(_count_duplicates(df, key, rule))
    return violations


def _count_duplicates(df: DataFrame, key: Sequence[str], rule: str) -> DataFrame:
    key_counts = (
        repartition_by_size(df.select(*key).filter(all_not_null(key)), key)
        .groupBy(*key)
        .count()
    )
    return key_counts.select(lit(rule), zeroifnull(F.sum(col("count") - 1)))


def conform_to_schema(
    df: DataFrame, table: Table, order_by: Sequence[Column] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows cast to the table schema and rejected rows with an added ``reason``.

    Deduplication keeps the first row per key, sorting by ``order_by``, then by the rounded decimal values
    descending, then by the remaining columns. IDs are unique but not consecutive, because consecutive IDs
    would require a sort.
    """
    reason = coalesce(
        *(
            when(is_violated, name)
            for name, is_violated in build_row_rules(table).items()
        )
    )
    checked = replace_nan_with_null(df).withColumn("reason", reason)
    decimal_cols = [field.name for field in table.fields if field.type == FIGURE_TYPE]
    other_cols = [
        field.name
        for field in table.supplied_fields
        if field.name not in (*table.key, *decimal_cols)
    ]
    rounded = {
        f"_{name}": to_decimal(col(name), FIGURE_SCALE).cast(FIGURE_TYPE)
        for name in decimal_cols
    }
    dedup_order = [
        *order_by,
        *map(desc, rounded),
        *map(asc_nulls_last, other_cols),
        *map(desc, decimal_cols),
    ]

    def add_row_number(group_df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.running_total(group_df, "_copy", lit(1))

    valid_rows = checked.filter(isnull("reason")).drop("reason").withColumns(rounded)
    numbered = materialize(
        apply_in_group_order(valid_rows, table.key, dedup_order, add_row_number)
    )
    generated = {
        ID.name: monotonically_increasing_id(),
        CREATED_AT.name: localtimestamp(),
    }
    deduped = numbered.filter(col("_copy") == 1).withColumns(
        generated | {name: col(f"_{name}") for name in decimal_cols}
    )
    duplicates = numbered.filter(col("_copy") > 1).select(
        *df.columns, lit(DUPLICATE_KEY_RULE).alias("reason")
    )
    return (
        deduped.select(*(col(field.name).cast(field.type) for field in table.fields)),
        checked.filter(isnotnull("reason")).unionByName(duplicates),
    )
