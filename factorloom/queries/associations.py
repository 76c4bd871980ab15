"""Association measures between columns of the panel and the securities table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.cluster import resolve_output_dir, spread
from factorloom.operators import association, encoding
from factorloom.sources import sinks
from factorloom.sources.panel import Panel, read_panel
from factorloom.sources.tables import read_table

SECURITY_CATEGORY_COLUMNS = (
    "sector",
    "venue",
    "currency",
    "size_grp",
    "share_type",
    "is_primary",
)
GROUP_COLUMNS = ("excntry", "sector", "size_grp")


def mixed_type_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the securities table numerically, and write each column's kind and category count to ``column_kinds``."""
    encoded = encoding.encode_mixed(_read_securities(spark, data_dir), ["id"])
    sinks.write_report(
        encoded.columns,
        f"{resolve_output_dir(spark, 'encoding', output_dir)}/column_kinds",
        "column",
    )
    return encoded.rows.withColumnRenamed("listed_at", "listed_days")


def pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the target and raw features, to identify redundant predictors."""
    panel = read_panel(spark, data_dir)
    df = panel.roles.restore(panel.rows)
    return association.pearson_pairs(
        df, [name for name in df.columns if name in _get_numeric_columns(panel)]
    )


def correlation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation ratio (eta) of the target and each feature by country, sector and size group."""
    panel = read_panel(spark, data_dir)
    joined_df = _join_securities(panel, _read_securities(spark, data_dir))
    ratios_df = association.correlation_ratios(
        joined_df, GROUP_COLUMNS, _get_numeric_columns(panel)
    )
    return ratios_df.withColumnsRenamed(
        {"column_a": "category_column", "column_b": "value_column"}
    )


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramér's V for every pair of categorical columns in the securities table."""
    return association.cramers_v(
        _read_securities(spark, data_dir), SECURITY_CATEGORY_COLUMNS
    )


def association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a symmetric association matrix over all numeric, date and categorical panel and securities columns."""
    return association.association_matrix(
        _join_securities(read_panel(spark, data_dir), _read_securities(spark, data_dir))
    )


def _read_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "securities").drop("sec_name")


def _join_securities(panel: Panel, securities_df: DataFrame) -> DataFrame:
    return panel.roles.restore(
        spread(panel.rows).join(securities_df, "id", "left").drop("id")
    )


def _get_numeric_columns(panel: Panel) -> list[str]:
    return [panel.roles.target, *panel.features]
