"""Batch SQL equivalents of the streaming queries in :mod:`monitors`, once all input has been processed."""

from factorloom.queries.ingestion_sql import LATEST_DELIVERIES, NUMERIC_COLUMNS_SQL
from factorloom.queries.portfolios_sql import (
    DEMEANED_POSITIONS,
    PREDICTIONS,
    CROSS_SECTION_KEYS,
)

STREAM_FEED_LATEST = f"SELECT id, eom, delivery_id, n_versions, excntry, {NUMERIC_COLUMNS_SQL} FROM {LATEST_DELIVERIES}"

STREAM_FORECAST_ACCURACY = f"""
SELECT model, eom, n_rows, sse / n_rows AS mse, 1 - sse / nullif(sse_null, 0) AS oos_r2,
       1 - sum(sse) OVER to_date / nullif(sum(sse_null) OVER to_date, 0) AS running_r2
FROM (
    SELECT model, eom, count(*) AS n_rows, sum(pow(y - pred, 2)) AS sse, sum(pow(y - y_null, 2)) AS sse_null
    FROM {PREDICTIONS}
    WHERE isfinite(y_null)
    GROUP BY model, eom
)
WINDOW to_date AS (PARTITION BY model ORDER BY eom)
"""

STREAM_PORTFOLIO_RETURNS = f"""
SELECT {CROSS_SECTION_KEYS}, count(*) AS n_rows, sum(weight * y) AS ret, avg(y) AS market_ret FROM {DEMEANED_POSITIONS} GROUP BY ALL
"""
