"""Forecast tables with one ``pred_<model>`` column per model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.names import name_at, pack_columns, quoted
from factorloom.functions.numeric import is_finite
from factorloom.sources.panel import Roles, SchemaError

PREDICTION_PREFIX = "pred_"


def get_model_names(forecasts_df: DataFrame) -> list[str]:
    """Return the model names in column order."""
    names = [
        name.removeprefix(PREDICTION_PREFIX)
        for name in forecasts_df.columns
        if name.startswith(PREDICTION_PREFIX)
    ]
    if not names:
        raise SchemaError(f"The forecast table has no '{PREDICTION_PREFIX}' column.")
    return names


def build_forecast_schema(models: Sequence[str], roles: Roles = Roles()) -> str:
    column_types = {
        roles.id: "bigint",
        roles.date: "date",
        "window_no": "int",
        roles.target: "double",
        "y_null": "double",
    }
    column_types |= {PREDICTION_PREFIX + model: "double" for model in models}
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())


def filter_labelled(forecasts_df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the rows with a finite target, using the canonical column names."""
    return roles.adopt(forecasts_df).where(is_finite("y"))


def to_long_complete_cases(
    forecasts_df: DataFrame, models: Sequence[str], roles: Roles = Roles()
) -> DataFrame:
    """Apply :func:`to_long` to the rows where ``y_null`` and the predictions of all ``models`` are finite."""
    required_columns = ["y_null", *(PREDICTION_PREFIX + model for model in models)]
    missing_columns = [
        name for name in required_columns if name not in forecasts_df.columns
    ]
    if missing_columns:
        raise SchemaError(f"The forecast table lacks the columns {missing_columns}.")
    return to_long(
        forecasts_df.where(
            reduce(and_, (is_finite(quoted(name)) for name in required_columns))
        ),
        roles,
        models,
    )


def to_long(
    forecasts_df: DataFrame, roles: Roles = Roles(), models: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot to one row per input row and ``model``, keeping rows where ``pred`` and the target are finite."""
    models = models or get_model_names(forecasts_df)
    labelled_df = filter_labelled(forecasts_df, roles)
    id_columns = [
        quoted(name)
        for name in labelled_df.columns
        if not name.startswith(PREDICTION_PREFIX)
    ]
    long_df = labelled_df.select(
        *id_columns,
        F.posexplode(
            pack_columns([PREDICTION_PREFIX + model for model in models])
        ).alias("pos", "pred"),
    )
    return long_df.where(is_finite("pred")).select(
        name_at(models).alias("model"), *id_columns, "pred"
    )
