"""SQL equivalents of the queries in :mod:`preparation`. Each step is fitted on the previous step's output."""

from itertools import combinations

from factorloom.queries.preparation import INTERACTING_FEATURES, LONG_TAILED_FEATURES
from factorloom.queries.shared_sql import (
    FEATURES,
    STUDY_PERIOD_FILTER,
    LABELLED_ROWS,
    SPLIT_EXPR,
    TARGET,
    WINDOWED_ROWS,
    average_rank,
    format_each,
    finite_or_null,
    signed_log,
    skewness,
    unpivot_sql,
)

# Each step is a pair of SQL fragments: the aggregates fitted on the training split and the transform that uses them.
IMPUTE_STEP = "median(value) AS impute_median", "coalesce(value, impute_median)"
WINSORIZE_STEP = (
    "quantile_cont(value, 0.01::DOUBLE) AS winsor_lower, quantile_cont(value, 0.99::DOUBLE) AS winsor_upper",
    "CASE WHEN value < winsor_lower THEN winsor_lower WHEN value > winsor_upper THEN winsor_upper ELSE value END",
)
SCALE_STEP = (
    "avg(value) AS scale_mean, CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale_std",
    "coalesce((value - scale_mean) / scale_std, 0)",
)
COUNT_STEP = "count(value) AS n_values", "value"


def conditional_log_step(skew_condition: str) -> tuple[str, str]:
    skewness_expr = (
        f"CASE WHEN count(value) > 0 THEN {skewness('value')} END AS skewness"
    )
    is_logged_expr = f"coalesce(abs(skewness) {skew_condition}, false) AS is_logged"
    return (
        f"{skewness_expr}, {is_logged_expr}",
        f"CASE WHEN is_logged THEN {signed_log('value')} ELSE value END",
    )


IMPUTE_FIRST_STEPS = [
    COUNT_STEP,
    IMPUTE_STEP,
    conditional_log_step("> 10"),
    WINSORIZE_STEP,
    SCALE_STEP,
]
LOG_FIRST_STEPS = [
    COUNT_STEP,
    conditional_log_step(">= 1"),
    WINSORIZE_STEP,
    IMPUTE_STEP,
    SCALE_STEP,
]
WINSOR_FIRST_STEPS = [WINSORIZE_STEP, IMPUTE_STEP, SCALE_STEP]

LOG_SIZE_FEATURES = [*FEATURES[1:], "log_me"]
STUDY_ROWS = f"""(
    SELECT 0 AS window_no, {SPLIT_EXPR} AS split, * REPLACE ({finite_or_null(TARGET)} AS {TARGET}) FROM stock_panel WHERE {STUDY_PERIOD_FILTER}
)"""
FULL_PERIOD_ROWS = f"""(
    SELECT 0 AS window_no, {SPLIT_EXPR} AS split, *, CASE WHEN isfinite(me) THEN ln(1 + greatest(me, 0)) END AS log_me
    FROM {LABELLED_ROWS}
)"""
PARAMETER_COLUMNS = "feature, n_values, skewness, is_logged, winsor_lower, winsor_upper, impute_median, scale_mean, scale_std"


def build_preprocessing_ctes(
    source: str, steps: list[tuple[str, str]], feature_names: list[str] = FEATURES
) -> str:
    """Build a WITH clause that defines the ``parameters`` and ``processed`` CTEs."""
    numbered_source = f"(SELECT row_number() OVER () AS row_no, * FROM {source})"
    ctes = [
        f"values_0 AS MATERIALIZED {unpivot_sql(numbered_source, f'row_no, window_no, split, id, eom, {TARGET}', feature_names)}"
    ]
    for i, (agg_exprs, transform_expr) in enumerate(steps):
        ctes += [
            f"fit_{i} AS (SELECT window_no, feature, {agg_exprs} FROM values_{i} WHERE split = 'train' GROUP BY 1, 2)",
            f"""values_{i + 1} AS MATERIALIZED (
                SELECT values_{i}.* REPLACE ({transform_expr} AS value)
                FROM values_{i} JOIN fit_{i} USING (window_no, feature)
            )""",
        ]
    joined_fits = " NATURAL JOIN ".join(f"fit_{i}" for i in range(len(steps)))
    ctes += [
        f"parameters AS (SELECT * FROM {joined_fits})",
        f"processed AS (SELECT * FROM values_{len(steps)})",
    ]
    return "WITH " + ",\n".join(ctes)


def build_preprocessing_query(
    source: str,
    steps: list[tuple[str, str]],
    passthrough_columns: str,
    feature_names: list[str] = FEATURES,
) -> str:
    return f"""
    {build_preprocessing_ctes(source, steps, feature_names)}
    SELECT {passthrough_columns}, {", ".join(f"x[{pos + 1}] AS {name}" for pos, name in enumerate(feature_names))}
    FROM (SELECT {passthrough_columns}, list(value ORDER BY pos) AS x FROM processed GROUP BY row_no, {passthrough_columns})
    """


PREPARE_SPLITS_IMPUTE_FIRST = build_preprocessing_query(
    STUDY_ROWS, IMPUTE_FIRST_STEPS, f"split, id, eom, {TARGET}"
)
PREPARE_SPLITS_LOG_FIRST = build_preprocessing_query(
    STUDY_ROWS, LOG_FIRST_STEPS, f"split, id, eom, {TARGET}"
)
WINSOR_FIRST_FEATURES = build_preprocessing_query(
    FULL_PERIOD_ROWS, WINSOR_FIRST_STEPS, f"split, id, eom, {TARGET}", LOG_SIZE_FEATURES
)
LISTED_LOG_FEATURES = build_preprocessing_query(
    FULL_PERIOD_ROWS,
    [
        IMPUTE_STEP,
        (
            "count(value) AS n_values",
            f"CASE WHEN n_values > 0 THEN {signed_log('value')} ELSE 0 END",
        ),
    ],
    "id, eom",
    list(LONG_TAILED_FEATURES),
)

IMPUTE_FIRST_PARAMS = f"{build_preprocessing_ctes(STUDY_ROWS, IMPUTE_FIRST_STEPS)} SELECT {PARAMETER_COLUMNS} FROM parameters"
LOG_FIRST_PARAMS = f"{build_preprocessing_ctes(STUDY_ROWS, LOG_FIRST_STEPS)} SELECT {PARAMETER_COLUMNS} FROM parameters"
ROLLING_PREP_PARAMS = f"""
{build_preprocessing_ctes(f"(SELECT role AS split, * FROM {WINDOWED_ROWS} WHERE role = 'train')", IMPUTE_FIRST_STEPS)}
SELECT window_no, {PARAMETER_COLUMNS} FROM parameters
"""

TOP_SKEWED = f"""
{build_preprocessing_ctes(FULL_PERIOD_ROWS, [IMPUTE_STEP])},
stages AS (
    SELECT unnest(['before', 'after']) AS stage, pos, feature, unnest([value, {signed_log("value")}]) AS value
    FROM processed
    WHERE split = 'train' AND value IS NOT NULL
),
measured AS (SELECT stage, pos, feature, abs({skewness("value")}) AS abs_skew FROM stages GROUP BY ALL)
SELECT stage, (row_number() OVER (PARTITION BY stage ORDER BY abs_skew DESC, pos))::INTEGER AS rank_no,
       feature, abs_skew
FROM measured
QUALIFY rank_no <= 10
"""

DESIGN_MATRIX = f"""
SELECT id, eom, split, {TARGET} AS y, [{format_each(finite_or_null("{0}"), LOG_SIZE_FEATURES)}] AS x FROM {FULL_PERIOD_ROWS}
"""

COUNTRY_ONE_HOT = f"""
WITH kept AS (
    SELECT excntry AS category, (row_number() OVER (ORDER BY excntry NULLS LAST) - 2)::INTEGER AS hot_index
    FROM {LABELLED_ROWS}
    WHERE year(eom) <= 2015
    GROUP BY excntry
    QUALIFY hot_index >= 0
)
SELECT id, eom, excntry,
       [(slot IS NOT DISTINCT FROM hot_index)::DOUBLE FOR slot IN range(width)] AS indicators, hot_index
FROM {LABELLED_ROWS} LEFT JOIN kept ON excntry IS NOT DISTINCT FROM category, (SELECT count(*) AS width FROM kept)
"""

PAIR_INTERACTIONS = f"""
SELECT id, eom, {", ".join(f"{finite_or_null(f'{a} * {b}')} AS {a}_x_{b}" for a, b in combinations(INTERACTING_FEATURES, 2))}
FROM stock_panel
"""

WEIGHTED_FEATURES = f"""
WITH weights AS (SELECT map(list(feature), list({finite_or_null("hand_weight")})) AS weight FROM feature_catalog)
SELECT id, eom, {format_each(finite_or_null("{0}") + " * sqrt(greatest(coalesce(weight['{0}'], 0), 1e-12)) AS {0}")}
FROM stock_panel, weights
"""

CROSS_SECTION_RANKS = f"SELECT id, eom, {format_each(average_rank(finite_or_null('{0}'), 'eom') + ' AS {0}')} FROM stock_panel"
