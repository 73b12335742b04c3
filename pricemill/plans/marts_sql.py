"""DuckDB reference SQL for the queries in ``marts``."""

from pricemill.plans.shared_sql import (
    CATEGORY_MART_CTE,
    CELL_CHANGES_CTE,
    COMPARISON_CTE,
    STATE_MART_CTE,
    nan_to_null_sql,
    lag_changes_sql,
)

INFLATION_BY_STATE = f"WITH {STATE_MART_CTE} SELECT * FROM state_mart"

INFLATION_BY_CATEGORY = f"WITH {CATEGORY_MART_CTE} SELECT * FROM category_mart"

STATE_COMPARISON = f"WITH {COMPARISON_CTE} SELECT * FROM comparison"

INFLATION_BY_STATE_CATEGORY = (
    f"WITH {CELL_CHANGES_CTE} SELECT * EXCLUDE (year_before) FROM changes"
)

INFLATION_BY_SUBCATEGORY = f"""
WITH means AS (
    SELECT digits, division AS code, date, avg(index) AS avg_index
    FROM (SELECT 3 AS digits, * FROM {nan_to_null_sql("cpi_data_3d")} UNION ALL SELECT 4, * FROM {nan_to_null_sql("cpi_data_4d")})
    WHERE division IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT digits, code, date,
    (SELECT min(desc_en) FROM categories c
        WHERE c.digits = means.digits AND if(c.digits = 3, group_code, class_code) = code) AS category_name,
    avg_index, {lag_changes_sql("avg_index", "PARTITION BY digits, code ORDER BY date")}
FROM means
"""
