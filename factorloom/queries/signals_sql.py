"""Reference SQL for the queries in :mod:`signals`."""

from factorloom.queries.preparation_sql import (
    IMPUTE_FIRST_STEPS,
    build_preprocessing_ctes,
)
from factorloom.queries.shared_sql import (
    FEATURES,
    LABELLED_ROWS,
    TARGET,
    WINDOWED_ROWS,
    average_rank,
    correlation,
    sample_std,
    unpivot_sql,
)

MONTHLY_FEATURE_IC = f"""
SELECT feature, eom, count(*) AS n_rows, count(a) AS n_pairs,
       CASE WHEN count(*) >= 30 THEN {correlation("a", "b")} END AS ic
FROM (
    SELECT feature, eom, {average_rank("value", "feature, eom")} AS a,
           {average_rank(f"CASE WHEN value IS NOT NULL THEN {TARGET} END", "feature, eom")} AS b
    FROM {unpivot_sql(LABELLED_ROWS, f"eom, {TARGET}")}
)
GROUP BY feature, eom
"""

ROLLING_FEATURE_IC = f"""
{build_preprocessing_ctes(f"(SELECT role AS split, * FROM {WINDOWED_ROWS} WHERE role = 'train')", IMPUTE_FIRST_STEPS)},
ranked AS (
    SELECT window_no, feature, eom, {average_rank("round(value, 12)", "window_no, feature, eom")} AS a,
           {average_rank(TARGET, "window_no, feature, eom")} AS b
    FROM processed
),
monthly AS (
    SELECT window_no, feature, eom, CASE WHEN count(*) >= 30 THEN {correlation("a", "b")} END AS ic
    FROM ranked
    GROUP BY 1, 2, 3
)
SELECT window_no, feature, count(ic) AS n_months, avg(ic) AS ic_mean FROM monthly GROUP BY 1, 2
"""


def newey_west_sql(source: str, key: str, order_by: str) -> str:
    """Build a subquery for the Newey-West t-statistic of the mean IC per ``key``, from its lagged autocovariances."""
    return f"""(
        WITH deviations AS (
            SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS t,
                   count(*) OVER whole AS n, avg(ic) OVER whole AS level, ic - level AS d,
                   round(max(ic) OVER whole - min(ic) OVER whole, 14) > 0 AS varies,
                   least(floor(4 * pow(n / 100, 2 / 9)), n - 1)::INTEGER AS n_lags
            FROM {source}
            WHERE ic IS NOT NULL
            WINDOW whole AS (PARTITION BY {key})
        )
        SELECT {key}, a.n, a.n_lags, a.level,
               sum((1 - abs(a.t - b.t) / (a.n_lags + 1)) * a.d * b.d) / a.n AS long_run,
               CASE WHEN a.varies AND long_run > 0 THEN a.level / sqrt(long_run / a.n) ELSE 0 END AS t_stat
        FROM deviations AS a JOIN deviations AS b USING ({key})
        WHERE abs(a.t - b.t) <= a.n_lags
        GROUP BY {key}, a.n, a.n_lags, a.level, a.varies
    )"""


FEATURE_IC_NEWEY_WEST = f"""
SELECT feature, coalesce(n, 0) AS n_months, coalesce(n_lags, 0) AS n_lags,
       level AS ic_mean, coalesce(t_stat, 0) AS t_stat
FROM (SELECT unnest({FEATURES}) AS feature)
LEFT JOIN {newey_west_sql(f"({MONTHLY_FEATURE_IC})", "feature", "eom")} USING (feature)
"""

SELECTION_CTES = """
windows AS (SELECT DISTINCT * FROM selector_picks),
picks AS (
    SELECT DISTINCT * FROM (SELECT run_id, window_no, unnest(picked) AS feature FROM windows WHERE error_text IS NULL)
    WHERE feature IS NOT NULL
),
frequencies AS (
    SELECT run_id, feature, count(*) AS n_selected, n_windows, count(*) / n_windows AS selection_frequency
    FROM picks JOIN (SELECT run_id, count(*) AS n_windows FROM windows GROUP BY run_id) USING (run_id)
    GROUP BY run_id, feature, n_windows
)"""

SELECTION_IC_CTES = f"""{SELECTION_CTES},
window_ics AS (
    SELECT run_id, window_no, feature, avg(ic) AS ic
    FROM windows JOIN ({MONTHLY_FEATURE_IC}) ON eom BETWEEN train_start AND train_end
    GROUP BY ALL
)"""

SIGN_AGGREGATES = f"""
    avg(ic) AS ic_mean, CASE WHEN count(ic) = 1 THEN 0 ELSE {sample_std("ic")} END AS ic_std,
    count(*) FILTER (ic > 1e-12) AS n_pos, count(*) FILTER (ic < -1e-12) AS n_neg, count(ic) - n_pos - n_neg AS n_zero,
    greatest(n_pos, n_neg) / nullif(n_pos + n_neg, 0) AS sign_stability,
    CASE WHEN n_pos > n_neg THEN '+' WHEN n_neg > n_pos THEN '-' ELSE 'tie' END AS dominant_sign_label
"""

SELECTION_FREQUENCY = f"WITH {SELECTION_CTES} SELECT * FROM frequencies"

STABLE_FEATURES = f"""
WITH {SELECTION_CTES},
listed AS (
    SELECT run_id, threshold_pct,
           coalesce(list(feature ORDER BY feature) FILTER (100 * n_selected > threshold_pct * n_windows), [])
               AS features
    FROM (SELECT DISTINCT run_id, unnest([50, 70, 90]) AS threshold_pct FROM windows)
    LEFT JOIN frequencies USING (run_id)
    GROUP BY run_id, threshold_pct
)
SELECT run_id, threshold_pct, len(features)::INTEGER AS n_features, features FROM listed
"""

SIGN_STABILITY = f"""
WITH {SELECTION_IC_CTES},
signs AS (SELECT run_id, feature, {SIGN_AGGREGATES} FROM picks NATURAL LEFT JOIN window_ics GROUP BY run_id, feature)
SELECT * EXCLUDE (n_windows)
         REPLACE (CASE WHEN ic_mean IS NULL THEN '' ELSE dominant_sign_label END AS dominant_sign_label)
FROM frequencies JOIN signs USING (run_id, feature)
"""

ROBUST_FEATURES = f"""
SELECT run_id, feature, (row_number() OVER shortlist)::INTEGER AS rank_no,
       n_selected, selection_frequency, sign_stability, ic_mean
FROM ({SIGN_STABILITY})
WHERE selection_frequency >= 0.7 AND sign_stability >= 0.85 AND n_selected >= 5
WINDOW shortlist AS (PARTITION BY run_id ORDER BY sign_stability DESC, selection_frequency DESC, ic_mean DESC, feature)
"""

SELECTION_REPORT = f"""
WITH {SELECTION_IC_CTES},
signs AS (
    SELECT run_id, feature, {SIGN_AGGREGATES}
    FROM (SELECT DISTINCT run_id, unnest({FEATURES}) AS feature FROM windows) NATURAL LEFT JOIN window_ics
    GROUP BY run_id, feature
),
report AS (
    SELECT run_id, feature, coalesce(selection_frequency, 0) AS sel_freq, coalesce(t_stat, 0) AS t_stat,
           signs.* EXCLUDE (run_id, feature)
    FROM signs
    LEFT JOIN frequencies USING (run_id, feature)
    LEFT JOIN {newey_west_sql("window_ics", "run_id, feature", "window_no")} USING (run_id, feature)
)
SELECT *, greatest(0.01, 0.5 * sel_freq + 0.5 * tanh(abs(t_stat) / 2)) AS feat_w FROM report
"""

RANKED_FEATURES = f"""
SELECT run_id, metric, (row_number() OVER leaders)::INTEGER AS rank_no, feature, metric_value, dominant_sign_label
FROM (
    SELECT *, unnest(['sel_freq', 'ic_mean', 't_stat']) AS metric, unnest([sel_freq, ic_mean, t_stat]) AS metric_value
    FROM ({SELECTION_REPORT})
)
WHERE metric_value IS NOT NULL
WINDOW leaders AS (
    PARTITION BY run_id, metric ORDER BY round(metric_value, 9) DESC, list_position({FEATURES}, feature)
)
QUALIFY rank_no <= 30
"""

WINDOW_AUDIT = f"""
WITH {SELECTION_IC_CTES},
sized AS (
    SELECT *, (SELECT count(*) FROM {LABELLED_ROWS} WHERE eom BETWEEN train_start AND train_end) AS n_train FROM windows
)
SELECT run_id, window_no, train_start, train_end, n_train,
       CASE WHEN n_train < 1000 THEN 'too_few_rows' WHEN error_text IS NOT NULL THEN 'error' ELSE 'ok' END AS status,
       count(feature) AS n_selected, count(ic) AS n_with_ic, avg(abs(ic)) AS mean_abs_ic
FROM sized LEFT JOIN picks USING (run_id, window_no) LEFT JOIN window_ics USING (run_id, window_no, feature)
GROUP BY ALL
"""
