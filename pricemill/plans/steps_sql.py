"""DuckDB reference SQL for the queries in ``steps``. The two single-row queries are in ``reports_sql``."""

from pricemill.plans.shared_sql import CATEGORY_MEANS_CTE, LATEST_LEVELS_CTE, PANEL_CTE

HEADLINE_ROWS = f"WITH {PANEL_CTE} SELECT * FROM panel WHERE division = 'overall'"

COMPONENT_ROWS = f"WITH {PANEL_CTE} SELECT * FROM panel WHERE division <> 'overall'"

LATEST_ROWS = f"WITH {PANEL_CTE} SELECT * FROM panel QUALIFY date = max(date) OVER ()"

NATIONAL_ROWS = f"WITH {PANEL_CTE} SELECT * FROM panel WHERE state = 'National'"

CATEGORY_AVERAGE = f"WITH {CATEGORY_MEANS_CTE} SELECT * FROM means"

PIVOTED_DIVISIONS = f"WITH {PANEL_CTE}, {LATEST_LEVELS_CTE} SELECT * FROM levels"

PANEL_WITH_REGIONS = f"WITH {PANEL_CTE} SELECT panel.*, region FROM panel LEFT JOIN states ON state_name = state"
