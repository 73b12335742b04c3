"""Per-series exponential smoothing, which is recursive and cannot be expressed as a window function."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lag, zeroifnull

from pricemill.conventions import SERIES_KEY
from pricemill.functions.dates import month_number
from pricemill.operators.cells import monthly_window


def smooth_trend(
    cells: DataFrame, level_gain: float = 0.5, slope_gain: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing, scaling the trend by the number of months between cells.

    ``next_index`` is the one-month-ahead forecast, based only on the current and earlier cells.
    Spark shuffles and sorts the series. Each task then streams its partition in Arrow batches, vectorizing
    across the series in a batch and carrying only the last level and slope into the next batch.
    """

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = (np.nan, np.nan)
        for batch in batches:
            values = batch["index_value"].to_numpy()
            # Append a sentinel that terminates the last series. As index -1, it also precedes the first row.
            month_gaps = np.append(batch["months"].to_numpy(), 0)
            level = np.append(values, carryover[0])
            slope = np.append(np.zeros(len(values)), carryover[1])
            row_idx = np.flatnonzero((month_gaps > 0) & (np.roll(month_gaps, 1) == 0))
            while row_idx.size:
                gap = month_gaps[row_idx]
                prev_level = level[row_idx - 1]
                prev_slope = slope[row_idx - 1]
                level[row_idx] = level_gain * values[row_idx] + (1 - level_gain) * (
                    prev_level + gap * prev_slope
                )
                slope[row_idx] = (
                    slope_gain * (level[row_idx] - prev_level) / gap
                    + (1 - slope_gain) * prev_slope
                )
                row_idx = row_idx[month_gaps[row_idx + 1] > 0] + 1
            carryover = (level[-2], slope[-2])
            smoothed = batch.drop_columns("months").append_column(
                "level", pa.array(level[:-1])
            )
            yield smoothed.append_column("next_index", pa.array((level + slope)[:-1]))

    series_df = cells.select(*SERIES_KEY, "month", "index_value")
    months_since_prev = month_number("month") - month_number(
        lag("month").over(monthly_window())
    )
    sorted_df = series_df.withColumn(
        "months", zeroifnull(months_since_prev)
    ).sortWithinPartitions(*SERIES_KEY, "month")
    return sorted_df.mapInArrow(
        smooth_partition, f"{series_df.schema.toDDL()}, level double, next_index double"
    )
