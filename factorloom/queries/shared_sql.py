"""Shared DuckDB SQL fragments.

Each ``*_sql`` module contains simple reference implementations of the queries in its sibling module.
The tests compare the Spark results against these statements; they are never run in a job.
"""

from __future__ import annotations

from collections.abc import Iterable

TARGET = "ret_exc_lead1m"

# The panel's features in column order, grouped by theme.
FEATURES = """
    me be_me sale_me ni_me ocf_me fcf_me ebitda_mev div12m_me at_me
    gp_at ope_be cop_at ocf_at op_at niq_be
    at_gr1 sale_gr1 capx_gr1 inv_gr1 noa_gr1a emp_gr1 oaccruals_at taccruals_at chcsho_12m eqnpo_12m netis_at
    ret_1_0 ret_6_1 ret_12_1 ret_60_12 resff3_12_1 seas_1_1an
    beta_60m ivol_capm_21d ivol_ff3_21d rvol_21d rmax1_21d rmax5_21d rmax5_rvol_21d
    dolvol turnover_126d ami_126d bidaskhl_21d
    cash_at age z_score o_score f_score qmj mispricing_mgmt
    niq_su
""".split()


def format_each(
    template: str, columns: Iterable[str] = FEATURES, separator: str = ", "
) -> str:
    """Substitute each column name for ``{0}`` in ``template`` and join the results."""
    return separator.join(template.format(name) for name in columns)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def signed_log(expr: str) -> str:
    return f"sign({expr}) * ln(1 + abs({expr}))"


def number(expr: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    parsed = finite_or_null(f"try_cast(trim({expr}, ' ') AS DOUBLE)")
    return (
        f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') THEN {parsed} END"
    )


def parse_iso_date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({expr} AS DATE) END"


def average_rank(expr: str, partition_by: str) -> str:
    over_clause = f"OVER (PARTITION BY {partition_by} ORDER BY {expr} NULLS LAST)"
    return f"CASE WHEN {expr} IS NOT NULL THEN (rank() {over_clause} + count(*) {over_clause}) / 2 END"


def correlation(a: str, b: str) -> str:
    """Build a correlation that is null if either input is constant, rounded so perfect correlations are exactly 1."""
    return f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN round(corr({a}, {b}), 14) END"


def sample_std(expr: str) -> str:
    return f"CASE WHEN count({expr}) >= 2 AND min({expr}) = max({expr}) THEN 0 ELSE stddev_samp({expr}) END"


def skewness(expr: str) -> str:
    return f"CASE WHEN count({expr}) >= 3 AND min({expr}) < max({expr}) THEN skewness({expr}) ELSE 0 END"


def unpivot_sql(
    source: str, id_columns: str, value_columns: Iterable[str] = FEATURES
) -> str:
    """Unpivot ``value_columns`` into rows of ``feature``, ``pos``, ``raw`` and ``value`` (null unless finite)."""
    value_columns = list(value_columns)
    return f"""(
        SELECT *, {finite_or_null("raw")} AS value
        FROM (
            SELECT {id_columns}, unnest({value_columns}) AS feature, unnest(range({len(value_columns)})) AS pos,
                   unnest([{format_each("{0}::DOUBLE", value_columns)}]) AS raw
            FROM {source}
        )
    )"""


LABELLED_ROWS = f"(SELECT * FROM stock_panel WHERE isfinite({TARGET}))"
SPLIT_EXPR = "CASE WHEN year(eom) <= 2015 THEN 'train' WHEN year(eom) <= 2018 THEN 'valid' ELSE 'test' END"
STUDY_PERIOD_FILTER = "year(eom) BETWEEN 2005 AND 2024"

WINDOWED_ROWS = f"""(
    WITH calendar AS (SELECT eom, row_number() OVER (ORDER BY eom) - 1 AS month_no FROM {LABELLED_ROWS} GROUP BY eom),
    starts AS (
        SELECT month_no AS first_month, (row_number() OVER (ORDER BY month_no) - 1)::INTEGER AS window_no
        FROM calendar, (SELECT count(*) - 36 AS last_start FROM calendar)
        WHERE month_no = last_start OR (month_no < last_start AND month_no % 12 = 0)
    )
    SELECT window_no, CASE WHEN month_no < first_month + 24 THEN 'train' ELSE 'test' END AS role, panel.*
    FROM {LABELLED_ROWS} AS panel
    JOIN calendar USING (eom)
    JOIN starts ON month_no BETWEEN first_month AND first_month + 35
)"""
