"""Brute-force DuckDB reference SQL for the nearest-neighbor search in ``estimates``.

The other estimates have no exact expected result, so their tests measure model quality instead.
"""

from pricemill.plans.shared_sql import CELLS_CTE, LATEST_MONTH

LATEST_PROFILES = f"""
WITH {CELLS_CTE}
SELECT state, max(index_value) FILTER (division = '01') AS food_cpi,
    max(index_value) FILTER (division = '04') AS housing_cpi,
    max(index_value) FILTER (division = '07') AS transport_cpi
FROM cells WHERE month = {LATEST_MONTH} AND state <> 'National' AND division IN ('01', '04', '07')
GROUP BY state HAVING count(*) = 3
"""

NEAREST_PEERS = f"""
WITH profiles AS (SELECT state, [food_cpi, housing_cpi, transport_cpi] AS prices FROM ({LATEST_PROFILES})),
pairs AS (
    SELECT a.state, b.state AS peer_state, list_distance(a.prices, b.prices) AS distance
    FROM profiles a JOIN profiles b ON a.state <> b.state)
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY distance, peer_state))::INTEGER AS place,
    peer_state, distance
FROM pairs QUALIFY place <= 5
"""
