"""SQL equivalents of the queries in :mod:`calendars`."""

from factorloom.queries.shared_sql import LABELLED_ROWS, TARGET, WINDOWED_ROWS

ROLLING_WINDOWS = f"""
SELECT window_no,
       min(eom) AS train_start, max(eom) FILTER (role = 'train') AS train_end,
       min(eom) FILTER (role = 'test') AS test_start, max(eom) AS test_end,
       CASE WHEN max(eom) < DATE '2019-01-01' THEN 'tune' ELSE 'eval' END AS phase,
       count(*) FILTER (role = 'train') AS n_train, count(*) FILTER (role = 'test') AS n_test,
       avg({TARGET}) FILTER (role = 'train') AS y_null
FROM {WINDOWED_ROWS}
GROUP BY window_no
"""

WINDOW_ASSIGN = f"SELECT window_no, role, id, eom, {TARGET} FROM {WINDOWED_ROWS}"

EXPANDING_WINDOWS = f"""
WITH years AS (
    SELECT year(eom)::INTEGER AS test_year, count(*) AS n_test
    FROM {LABELLED_ROWS}
    WHERE year(eom) BETWEEN 2019 AND 2024
    GROUP BY 1
)
SELECT test_year, min(eom) AS train_start, max(eom) AS train_end, count(DISTINCT eom) AS n_train_months,
       count(eom) AS n_train, n_test, avg({TARGET}) AS y_null
FROM years LEFT JOIN {LABELLED_ROWS} ON year(eom) < test_year
GROUP BY test_year, n_test
"""

STRICT_WINDOWS = f"""
WITH numbered AS (
    SELECT id, eom, ((dense_rank() OVER (ORDER BY eom) - 1) // 12)::INTEGER AS window_no
    FROM {LABELLED_ROWS}
    WHERE year(eom) BETWEEN 2005 AND 2018
)
SELECT window_no, min(eom) AS train_start, max(eom) AS train_end, count(*) AS n_train,
       count(DISTINCT id) AS n_stocks, count(*) < 1000 AS too_few_rows
FROM numbered
GROUP BY window_no
HAVING count(DISTINCT eom) = 12
"""
