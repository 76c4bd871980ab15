"""Train, save and score a forecast model consisting of fitted preprocessing and a tuned ridge regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.names import nested_literal, pack_columns
from factorloom.operators.preprocessing import Preprocessor
from factorloom.operators.recipes import LOG_FIRST, Recipe
from factorloom.plans import holdout
from factorloom.plans.feature_chain import FeatureChain
from factorloom.sources import sinks
from factorloom.sources.panel import Panel


def train_model(
    panel: Panel,
    model_dir: str,
    recipe: Recipe = LOG_FIRST,
    alphas: Sequence[float] = holdout.MSE_ALPHAS,
) -> None:
    """Fit on the training split, tune on the validation split, and save the preprocessing and ``model`` as JSON."""
    with holdout.Holdout(panel, recipe) as dataset:
        moments = dataset.moments("valid", required=("train", "valid"))
        FeatureChain(dataset.preprocessor).save(panel.rows.sparkSession, model_dir)
    best_model_df = (
        holdout.tune_ridge(moments, alphas)
        .where("is_best")
        .select("alpha", "valid_mse", "intercept", "coef")
    )
    record = sinks.collect_records(best_model_df)[0] | {"features": panel.features}
    sinks.write_record(panel.rows.sparkSession, record, f"{model_dir}/model")


def is_trained(spark: SparkSession, model_dir: str) -> bool:
    return sinks.is_committed(spark, f"{model_dir}/model")


@dataclass(frozen=True)
class Scorer:
    features: list[str]
    preprocessor: Preprocessor
    intercept: float
    coef: list[float]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Scorer:
        record = sinks.read_record(spark, f"{model_dir}/model")
        if record is None:
            raise FileNotFoundError(f"No model has been saved in {model_dir}.")
        preprocessor = FeatureChain.load(spark, model_dir).preprocessor
        return cls(
            record["features"], preprocessor, record["intercept"], record["coef"]
        )

    def score(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Score raw feature columns, returning ``keys`` and ``pred``.

        Scoring is a single projection, so ``df`` may be a streaming DataFrame.
        """
        preprocessed_df = self.preprocessor.transform(
            df.select(*keys, pack_columns(self.features).alias("x"))
        )
        products = F.zip_with(
            "x",
            nested_literal(self.coef, "array<double>"),
            lambda value, coef: value * coef,
        )
        return preprocessed_df.select(
            *keys,
            F.aggregate(products, F.lit(self.intercept), lambda acc, x: acc + x).alias(
                "pred"
            ),
        )
