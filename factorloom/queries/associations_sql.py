"""SQL equivalents of the queries in :mod:`associations`."""

from factorloom.queries.associations import GROUP_COLUMNS, SECURITY_CATEGORY_COLUMNS
from factorloom.queries.shared_sql import (
    FEATURES,
    TARGET,
    correlation,
    format_each,
    unpivot_sql,
)

NUMERIC_COLUMNS = [TARGET, *FEATURES]

PEARSON_PAIRS = f"""
WITH cells AS MATERIALIZED {unpivot_sql("(SELECT row_number() OVER () AS row_no, * FROM stock_panel)", "row_no", NUMERIC_COLUMNS)},
paired AS (
    SELECT a.feature AS column_a, b.feature AS column_b,
           CASE WHEN b.value IS NOT NULL THEN a.value END AS x, CASE WHEN a.value IS NOT NULL THEN b.value END AS y
    FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.pos < b.pos
)
SELECT column_a, column_b, count(x) AS n_rows,
       CASE WHEN count(x) >= 2 THEN coalesce({correlation("x", "y")}, 0) END AS pearson
FROM paired
GROUP BY column_a, column_b
"""

CORRELATION_RATIO = f"""
WITH cells AS (
    SELECT unnest({list(GROUP_COLUMNS)}) AS category_column, unnest([{format_each("{0}", GROUP_COLUMNS)}]) AS category,
           feature AS value_column, value
    FROM {unpivot_sql("stock_panel LEFT JOIN securities USING (id)", format_each("{0}", GROUP_COLUMNS), NUMERIC_COLUMNS)}
),
explained AS (
    SELECT *, avg(value) OVER (PARTITION BY category_column, value_column, category) AS category_mean
    FROM cells
    WHERE category IS NOT NULL AND value IS NOT NULL
)
SELECT category_column, value_column, count(value) AS n_rows, count(DISTINCT category) AS n_categories,
       CASE WHEN min(value) = max(value) OR n_categories = 1 THEN 0
            ELSE sqrt(var_pop(category_mean) / var_pop(value)) END AS eta
FROM (SELECT DISTINCT category_column, value_column FROM cells)
LEFT JOIN explained USING (category_column, value_column)
GROUP BY category_column, value_column
"""

CRAMERS_V = f"""
WITH labels AS (
    SELECT id, unnest({list(SECURITY_CATEGORY_COLUMNS)}) AS name, unnest(range({len(SECURITY_CATEGORY_COLUMNS)})) AS pos,
           unnest([{format_each("{0}::VARCHAR", SECURITY_CATEGORY_COLUMNS)}]) AS label
    FROM securities
),
sizes AS (SELECT name, pos, count(DISTINCT label) AS k FROM labels GROUP BY ALL),
paired AS (
    SELECT a.name AS column_a, b.name AS column_b, a.label AS x, b.label AS y
    FROM labels AS a JOIN labels AS b ON a.id = b.id AND a.pos < b.pos
    WHERE a.label IS NOT NULL AND b.label IS NOT NULL
),
cells AS (
    SELECT column_a, column_b, n, coalesce(observed, 0) AS observed, x_total * y_total / n AS expected
    FROM (SELECT column_a, column_b, count(*) AS n FROM paired GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, x, count(*) AS x_total FROM paired GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, y, count(*) AS y_total FROM paired GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT *, count(*) AS observed FROM paired GROUP BY ALL)
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(n, 0) AS n_rows, a.k AS k_a, b.k AS k_b,
       sum(pow(observed - expected, 2) / expected) AS chi_square,
       sqrt(chi_square / n / greatest(least(a.k, b.k) - 1, 1)) AS cramers_v
FROM sizes AS a
JOIN sizes AS b ON a.pos < b.pos
LEFT JOIN cells ON cells.column_a = a.name AND cells.column_b = b.name
GROUP BY a.name, b.name, a.k, b.k, n
"""
