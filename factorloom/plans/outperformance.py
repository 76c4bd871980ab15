"""Binary classification of whether a stock's return exceeds the monthly cross-sectional median."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import create_literal_table
from factorloom.functions.splits import STUDY_SPLITS, SplitDates
from factorloom.operators import linear, logistic
from factorloom.operators.quantiles import MEDIAN_RANKS, order_statistics
from factorloom.operators.recipes import LOG_FIRST
from factorloom.plans.holdout import MSE_ALPHAS, Holdout
from factorloom.sources import sinks
from factorloom.sources.panel import Panel


def classify(
    panel: Panel,
    output_dir: str,
    alphas: Sequence[float] = MSE_ALPHAS,
    dates: SplitDates = STUDY_SPLITS,
) -> DataFrame:
    """Return the labelled validation and test rows with the ``outperforms`` label and its predicted ``prob``.

    A row outperforms if its target is strictly above its month's exact median. The alpha with the
    lowest validation log loss is selected, with ties broken by grid order. ``summary`` records the
    validation loss per alpha, and the selected model's test log loss and accuracy.
    """
    spark = panel.rows.sparkSession
    with Holdout(panel, LOG_FIRST, dates) as holdout:
        holdout.rows = _with_labels(holdout.rows)

        def get_labelled_rows(*splits: str) -> DataFrame:
            return holdout.labelled(*splits).withColumns(
                {"label": F.col("y") == 1, "y": F.col("target")}
            )

        if get_labelled_rows("train").select("label").distinct().count() < 2:
            raise ValueError(
                "The train split needs rows above their month's median and rows that are not."
            )
        models = logistic.fit_logistic(
            holdout.training(), len(panel.features), alphas, label="y"
        )
        valid_scores = _score_models(get_labelled_rows("valid"), models)
        if not valid_scores:
            raise ValueError("The valid split has no rows with a target.")
        best_pos = min(
            range(len(alphas)), key=lambda pos: round(valid_scores[pos]["log_loss"], 14)
        )
        best_model = models.where(F.col("grid_pos") == best_pos)
        test_scores = next(
            iter(_score_models(get_labelled_rows("test"), best_model)), {}
        )
        summary = {
            "valid_log_loss": {
                str(alpha): scores["log_loss"]
                for alpha, scores in zip(alphas, valid_scores)
            },
            "chosen_alpha": alphas[best_pos],
            "test_log_loss": test_scores.get("log_loss"),
            "test_accuracy": test_scores.get("accuracy"),
        }
        sinks.write_record(spark, summary, f"{output_dir}/summary")
        predictions = linear.predict(get_labelled_rows("valid", "test"), best_model)
    outcome_columns = F.col("label").alias("outperforms"), logistic.sigmoid(
        F.col("pred")
    ).alias("prob")
    return panel.roles.restore(
        predictions.select("split", "id", "eom", "y", *outcome_columns)
    )


def _with_labels(df: DataFrame) -> DataFrame:
    """Copy ``y`` to ``target`` and binarise ``y``: 1 if above the monthly median, 0 if not, null if missing."""
    medians = F.broadcast(_lower_medians(df.where(F.col("y").isNotNull())))
    label_columns = {
        "target": F.col("y"),
        "y": (F.col("y") > F.col("median")).cast("double"),
    }
    return df.join(medians, "eom", "left").withColumns(label_columns).drop("median")


def _lower_medians(df: DataFrame) -> DataFrame:
    """Return each month's lower median target. A target exceeds it if and only if it exceeds the true median."""
    targets = df.select("eom", F.array("y").alias("x"))
    order_stats = order_statistics(
        targets, ["eom"], {"median": MEDIAN_RANKS["median_floor"]}
    )
    return create_literal_table(
        df.sparkSession,
        order_stats["median"].droplevel("pos").items(),
        "eom date, median double",
    )


def _score_models(df: DataFrame, models: DataFrame) -> list[dict]:
    """Return each model's mean ``log_loss`` and ``accuracy`` in grid order, or an empty list if ``df`` is empty."""
    predictions = linear.apply_linear_forms(
        df.select("label", "x"), models, order=["grid_pos"]
    )
    log_odds = F.col("log_odds")
    label = F.col("label")
    scores = (
        predictions.select("label", F.posexplode("x").alias("pos", "log_odds"))
        .groupBy("pos")
        .agg(
            F.avg(logistic.log_loss(log_odds, label)).alias("log_loss"),
            F.avg(((log_odds > 0) == label).cast("double")).alias("accuracy"),
        )
    )
    return sinks.collect_records(scores.orderBy("pos"))
