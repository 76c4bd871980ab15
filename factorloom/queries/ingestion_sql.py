"""SQL equivalents of the queries in :mod:`ingestion`."""

from factorloom.queries.shared_sql import (
    FEATURES,
    STUDY_PERIOD_FILTER,
    LABELLED_ROWS,
    SPLIT_EXPR,
    TARGET,
    format_each,
    finite_or_null,
    parse_iso_date,
    number,
    unpivot_sql,
)

NUMERIC_COLUMNS = [TARGET, *FEATURES]
NUMERIC_COLUMNS_SQL = format_each("{0}", NUMERIC_COLUMNS)
FINITE_COLUMNS_SQL = format_each(finite_or_null("{0}") + " AS {0}", NUMERIC_COLUMNS)

TYPED_DELIVERIES = f"""(
    SELECT delivery_id, stated_at, id, last_day({parse_iso_date("trim(eom, ' ')")}) AS eom, excntry,
           {format_each(number("{0}") + " AS {0}", NUMERIC_COLUMNS)}
    FROM (SELECT DISTINCT * FROM panel_feed)
)"""

LATEST_DELIVERIES = f"""(
    SELECT *, count(*) OVER (PARTITION BY id, eom) AS n_versions
    FROM {TYPED_DELIVERIES}
    WHERE id IS NOT NULL AND eom IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, eom ORDER BY stated_at DESC, delivery_id DESC) = 1
)"""

PANEL_LOAD = f"SELECT id, eom, excntry, {FINITE_COLUMNS_SQL} FROM {LABELLED_ROWS}"

PANEL_PROFILE = f"""
SELECT coalesce(split, 'all') AS split, count(*) AS n_rows, count({finite_or_null(TARGET)}) AS n_with_target,
       count(DISTINCT id) AS n_stocks, count(DISTINCT eom) AS n_months, min(eom) AS first_eom, max(eom) AS last_eom
FROM (SELECT *, {SPLIT_EXPR} AS split FROM stock_panel)
GROUP BY ROLLUP (split)
"""

PANEL_KEY_AUDIT = f"""
WITH versions AS (SELECT id, eom, excntry, {FINITE_COLUMNS_SQL}, count(*) AS copies FROM stock_panel GROUP BY ALL)
SELECT id, eom, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions, count(DISTINCT {TARGET}) > 1 AS target_conflict
FROM versions
GROUP BY id, eom
HAVING sum(copies) > 1
"""

FINITE_ROWS_REPORT = f"""
SELECT {SPLIT_EXPR} AS split, count(*) AS n_before,
       count(*) FILTER ({format_each("isfinite({0})", NUMERIC_COLUMNS, " AND ")}) AS n_after, n_before - n_after AS n_dropped
FROM stock_panel
WHERE {STUDY_PERIOD_FILTER}
GROUP BY 1
"""

FEATURE_COVERAGE = f"""
SELECT feature, year(eom)::INTEGER AS eom_year, grp_idx,
       count(*) FILTER (raw IS NULL) AS n_null, count(*) FILTER (isnan(raw)) AS n_nan,
       count(*) FILTER (isinf(raw)) AS n_infinite, count(value) AS n_finite,
       min(value) AS min_value, max(value) AS max_value, coalesce(min(value) = max(value), false) AS is_constant
FROM {unpivot_sql("stock_panel", "eom")} LEFT JOIN feature_catalog USING (feature)
GROUP BY 1, 2, 3
"""

FEED_NUMERIC_COERCE = f"SELECT * EXCLUDE (stated_at) FROM {TYPED_DELIVERIES}"

PANEL_APPEND = f"""
WITH appended AS (
    SELECT id, eom, {TARGET}, NULL AS delivery_id FROM stock_panel
    UNION ALL
    SELECT id, eom, {TARGET}, delivery_id FROM {TYPED_DELIVERIES} WHERE id IS NOT NULL AND eom IS NOT NULL
)
SELECT eom, (row_number() OVER (ORDER BY eom) - 1)::INTEGER AS month_no, count(*) AS n_rows,
       count(delivery_id) AS n_appended, count({finite_or_null(TARGET)}) AS n_with_target, count(DISTINCT id) AS n_stocks
FROM appended
GROUP BY eom
"""

PANEL_UPSERT = f"""
WITH winners AS {LATEST_DELIVERIES}
SELECT id, eom, delivery_id, excntry, {NUMERIC_COLUMNS_SQL} FROM winners
UNION ALL
SELECT id, eom, NULL, excntry, {FINITE_COLUMNS_SQL} FROM stock_panel ANTI JOIN winners USING (id, eom)
"""
