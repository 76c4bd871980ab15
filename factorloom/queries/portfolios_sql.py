"""SQL equivalents of the queries in :mod:`portfolios`."""

from factorloom.queries.shared_sql import (
    LABELLED_ROWS,
    TARGET,
    average_rank,
    correlation,
    format_each,
    parse_iso_date,
    number,
    sample_std,
)

MODELS = ["value", "trend", "blend", "rating", "sparse"]
CROSS_SECTION_KEYS = "model, window_no, eom"

PREDICTIONS = f"""(
    SELECT * FROM (
        SELECT unnest({MODELS}) AS model, window_no, eom, id, {TARGET} AS y, y_null,
               unnest([{format_each("pred_{0}", MODELS)}]) AS pred
        FROM forecasts
    )
    WHERE isfinite(pred) AND isfinite(y)
)"""

ANNUALISED_METRICS = f"""
    12 * avg(ret) AS ann_ret, sqrt(12) * {sample_std("ret")} AS ann_vol, ann_ret / nullif(ann_vol, 0) AS sharpe
"""
IC_SUMMARY = f"""
    avg(ic) AS ic_mean, {sample_std("ic")} AS ic_std, ic_mean * sqrt(count(ic)) / nullif(ic_std, 0) AS t_stat
"""
R_SQUARED = """
    1 - sum(pow(y - pred, 2)) FILTER (isfinite(y_null)) / nullif(sum(pow(y - y_null, 2)) FILTER (isfinite(y_null)), 0)
"""


def rank_weights_sql(source: str, partition_keys: str) -> str:
    over_clause = f"OVER (PARTITION BY {partition_keys})"
    return f"""(
        WITH centred AS (SELECT *, {average_rank("pred", partition_keys)} - (count(*) {over_clause} + 1) / 2 AS tilt FROM {source}),
        capped AS (SELECT *, least(greatest(tilt / (sum(abs(tilt)) {over_clause} + 1e-8), -0.05), 0.05) AS held FROM centred)
        SELECT *, held / (sum(abs(held)) {over_clause} + 1e-8) AS weight FROM capped
    )"""


def rank_correlations_sql(partition_keys: str) -> str:
    return f"""(
        SELECT {partition_keys}, count(*) AS n_rows, {correlation("a", "b")} AS ic
        FROM (SELECT *, {average_rank("pred", partition_keys)} AS a, {average_rank("y", partition_keys)} AS b FROM {PREDICTIONS})
        GROUP BY {partition_keys}
    )"""


WINDOW_RETURNS = f"(SELECT {CROSS_SECTION_KEYS}, sum(weight * y) AS ret FROM {rank_weights_sql(PREDICTIONS, CROSS_SECTION_KEYS)} GROUP BY ALL)"

DEMEANED_POSITIONS = f"""(
    WITH tilted AS (
        SELECT *, CASE WHEN min(pred) OVER month = max(pred) OVER month THEN 0
                       ELSE pred - avg(pred) OVER month END AS tilt
        FROM {PREDICTIONS}
        WINDOW month AS (PARTITION BY {CROSS_SECTION_KEYS})
    )
    SELECT *, coalesce(tilt / nullif(sum(abs(tilt)) OVER (PARTITION BY {CROSS_SECTION_KEYS}), 0), 0) AS weight FROM tilted
)"""

SAVED_RETURNS = f"""(
    WITH files AS (SELECT file_id, regexp_split_to_array(csv_text, '\\r?\\n') AS lines FROM return_files),
    lines AS (
        SELECT file_id, string_split(lines[1], ',') AS header, string_split(unnest(lines[2:]), ',') AS cells
        FROM files
    ),
    cells AS (
        SELECT file_id, unnest(header[2:]) AS strategy, {parse_iso_date("cells[1]")} AS eom, unnest(cells[2:]) AS cell
        FROM lines
        WHERE len(cells) = len(header)
    )
    SELECT file_id, strategy, eom, avg({number("cell")}) AS ret FROM cells WHERE eom IS NOT NULL GROUP BY ALL
)"""

RANK_WEIGHTS = f"SELECT {CROSS_SECTION_KEYS}, id, pred, weight FROM {rank_weights_sql(PREDICTIONS, CROSS_SECTION_KEYS)}"

DEMEANED_WEIGHTS = (
    f"SELECT {CROSS_SECTION_KEYS}, id, pred, weight FROM {DEMEANED_POSITIONS}"
)

BALANCED_WEIGHTS = f"""
WITH centred AS (
    SELECT *, {average_rank("pred", CROSS_SECTION_KEYS)} - (count(*) OVER (PARTITION BY {CROSS_SECTION_KEYS}) + 1) / 2 AS tilt
    FROM {PREDICTIONS}
),
capped AS (
    SELECT *, least(0.5 * coalesce(tilt / nullif(sum(tilt) OVER leg, 0), 0), 0.05) AS held
    FROM centred
    WINDOW leg AS (PARTITION BY {CROSS_SECTION_KEYS}, sign(tilt))
)
SELECT {CROSS_SECTION_KEYS}, id, pred, coalesce(0.5 * sign(tilt) * held / nullif(sum(held) OVER leg, 0), 0) AS weight
FROM capped
WINDOW leg AS (PARTITION BY {CROSS_SECTION_KEYS}, sign(tilt))
"""

PORTFOLIO_RETURNS = f"""
SELECT *, product(1 + ret) OVER (PARTITION BY model ORDER BY eom) - 1 AS cum_ret
FROM (SELECT model, eom, count(*) AS n_windows, avg(ret) AS ret FROM {WINDOW_RETURNS} GROUP BY ALL)
"""

MARKET_RETURN = f"""
SELECT *, product(1 + ret) OVER (ORDER BY eom) - 1 AS cum_ret
FROM (SELECT eom, count(*) AS n_rows, avg({TARGET}) AS ret FROM {LABELLED_ROWS} GROUP BY eom)
"""

PREDICTION_IC = f"SELECT * FROM {rank_correlations_sql('model, eom')}"

MODEL_SCORECARD = f"""
WITH used AS (SELECT * FROM {PREDICTIONS} WHERE isfinite(y_null)),
errors AS (
    SELECT model, count(*) AS n_rows, avg(pow(y - pred, 2)) AS mse, {R_SQUARED} AS oos_r2 FROM used GROUP BY model
),
returns AS (SELECT model, eom, sum(weight * y) AS ret FROM {rank_weights_sql("used", "model, eom")} GROUP BY ALL)
SELECT * REPLACE (coalesce(sharpe, 0) AS sharpe)
FROM errors JOIN (SELECT model, {ANNUALISED_METRICS} FROM returns GROUP BY model) USING (model)
"""

WINDOW_METRICS = f"""
SELECT window_no, model, test_start, r2, ann_ret, coalesce(sharpe, 0) AS sharpe, ic_mean, ic_std, t_stat
FROM (SELECT window_no, model, min(eom) AS test_start, {R_SQUARED} AS r2 FROM {PREDICTIONS} GROUP BY 1, 2)
NATURAL JOIN (SELECT window_no, model, {ANNUALISED_METRICS} FROM {WINDOW_RETURNS} GROUP BY 1, 2)
NATURAL JOIN (SELECT window_no, model, {IC_SUMMARY} FROM {rank_correlations_sql(CROSS_SECTION_KEYS)} GROUP BY 1, 2)
"""

SUMMARY_METRICS = f"""
WITH per_window AS (
    SELECT * FROM {WINDOW_RETURNS}
    UNION ALL
    SELECT 'market', window_no, eom, avg({TARGET}) FROM forecasts WHERE isfinite({TARGET}) GROUP BY window_no, eom
),
returns AS (SELECT model, eom, avg(ret) AS ret FROM per_window WHERE year(eom) >= 2019 GROUP BY ALL)
SELECT *
FROM (SELECT model, count(*) AS n_months, {ANNUALISED_METRICS} FROM returns GROUP BY model)
LEFT JOIN (SELECT model, {IC_SUMMARY} FROM ({PREDICTION_IC}) WHERE year(eom) >= 2019 GROUP BY model) USING (model)
"""

BEST_MODEL_BY_WINDOW_SHARPE = f"""
WITH phases AS (SELECT window_no, year(max(eom)) < 2019 AS is_tuning FROM forecasts GROUP BY window_no),
scores AS (
    SELECT model, count(sharpe) FILTER (is_tuning) AS n_tune, avg(sharpe) FILTER (is_tuning) AS tune_sharpe,
           count(sharpe) FILTER (NOT is_tuning) AS n_eval, avg(sharpe) FILTER (NOT is_tuning) AS eval_sharpe
    FROM (SELECT unnest({MODELS}) AS model)
    LEFT JOIN ({WINDOW_METRICS}) USING (model)
    LEFT JOIN phases USING (window_no)
    GROUP BY model
)
SELECT *, row_number() OVER (ORDER BY tune_sharpe DESC NULLS LAST, list_position({MODELS}, model)) = 1 AS is_best
FROM scores
"""

SAVED_RETURNS_CUMULATIVE = f"""
SELECT *, CASE WHEN ret IS NOT NULL THEN product(1 + ret) OVER series - 1 END AS cum_ret
FROM {SAVED_RETURNS}
WINDOW series AS (PARTITION BY file_id, strategy ORDER BY eom)
"""

SAVED_RETURNS_PERFORMANCE = f"""
SELECT file_id, strategy, count(ret) AS n_months, count(*) - count(ret) AS n_missing,
       min(eom) AS first_eom, max(eom) AS last_eom, {ANNUALISED_METRICS}
FROM {SAVED_RETURNS}
GROUP BY file_id, strategy
"""

NAMED_PREDICTIONS = f"""(
    SELECT unnest(['blend', 'trend', 'rating']) AS model, unnest([0, 1, 2]) AS list_pos,
           unnest([pred_blend, pred_trend, pred_rating]) AS pred, eom, {TARGET} AS y, y_null
    FROM forecasts
    WHERE isfinite({TARGET}) AND isfinite(y_null)
      AND isfinite(pred_blend) AND isfinite(pred_trend) AND isfinite(pred_rating)
)"""

NAMED_MODELS_SCORECARD = f"""
WITH monthly AS (
    SELECT model, list_pos, eom, count(*) AS n, sum(weight * y) AS ret,
           sum((y - pred) ^ 2) AS sse, sum((y - y_null) ^ 2) AS sse_null
    FROM {rank_weights_sql(NAMED_PREDICTIONS, "model, eom")} GROUP BY ALL
), pooled AS (
    SELECT model, list_pos, sum(n) AS n_rows, count(*) AS n_months,
           1 - sum(sse) / nullif(sum(sse_null), 0) AS oos_r2, {ANNUALISED_METRICS}
    FROM monthly GROUP BY model, list_pos
)
SELECT model, list_pos, n_rows, n_months, oos_r2, ann_ret, coalesce(sharpe, 0) AS sharpe FROM pooled
"""

TRADING_COST_BACKTEST = f"""
WITH months AS (
    SELECT model, eom, n_windows, ret, row_number() OVER (PARTITION BY model ORDER BY eom) AS step
    FROM ({PORTFOLIO_RETURNS})
), positions AS (
    SELECT model, step, id, sum(weight / n_windows) AS held
    FROM ({RANK_WEIGHTS}) JOIN months USING (model, eom) GROUP BY ALL
), trades AS (
    SELECT model, eom, ret, id, abs(coalesce(held, 0) - coalesce(earlier, 0)) AS trade
    FROM positions
    FULL JOIN (SELECT model, step + 1 AS step, id, held AS earlier FROM positions) USING (model, step, id)
    JOIN months USING (model, step)
), spreads AS (
    SELECT id, eom, avg(bidaskhl_21d) AS spread
    FROM stock_panel WHERE isfinite(bidaskhl_21d) AND bidaskhl_21d >= 0 GROUP BY ALL
), charged AS (
    SELECT model, eom, ret AS gross_ret, sum(trade) AS turnover, sum(trade * coalesce(spread, 0.01) / 2) AS cost
    FROM trades ASOF LEFT JOIN spreads USING (id, eom) GROUP BY ALL
)
SELECT *, gross_ret - cost AS net_ret, product(1 + net_ret) OVER (PARTITION BY model ORDER BY eom) - 1 AS cum_net_ret
FROM charged
"""
