"""Compress a panel's features into a few non-linear factors and persist the model for inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import collect_bounded, create_literal_table
from factorloom.functions.splits import STUDY_SPLITS, SplitDates
from factorloom.operators import autoencoder, matrices
from factorloom.operators.autoencoder import Autoencoder, Layer, Training
from factorloom.operators.moments import Moments, grouped_moments
from factorloom.operators.recipes import IMPUTE_FIRST
from factorloom.plans.feature_chain import FeatureChain
from factorloom.plans.holdout import Holdout
from factorloom.sources import sinks
from factorloom.sources.panel import Panel


@dataclass(frozen=True)
class Compressor:
    chain: FeatureChain
    model: Autoencoder

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Compressor:
        record = sinks.read_record(spark, f"{model_dir}/model")
        if not record:
            raise FileNotFoundError(f"No complete model has been saved in {model_dir}.")
        layers = (
            Layer(*(np.array(record[layer_name][name]) for name in Layer._fields))
            for layer_name in Autoencoder._fields
        )
        return cls(FeatureChain.load(spark, model_dir), Autoencoder(*layers))

    def save(self, spark: SparkSession, model_dir: str, **metadata: dict) -> None:
        weights = {
            layer_name: {
                name: values.tolist() for name, values in layer._asdict().items()
            }
            for layer_name, layer in self.model._asdict().items()
        }
        sinks.write_record(spark, {}, f"{model_dir}/model")
        self.chain.save(spark, model_dir)
        sinks.write_record(spark, weights | metadata, f"{model_dir}/model")

    def encode(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Encode raw feature columns, returning ``passthrough_columns``, ``factors``, ``rebuilt`` and ``mse``."""
        encoded = autoencoder.encode(
            self.chain.inputs(df, passthrough_columns), self.model
        )
        return encoded.select("row.*", "factors", "rebuilt", "mse")


def compress(
    panel: Panel,
    model_dir: str,
    training_config: Training = Training(),
    dates: SplitDates = STUDY_SPLITS,
) -> DataFrame:
    """Fit an autoencoder on the labelled and unlabelled training rows, then write all rows to ``encoded``.

    The ``errors`` report compares each split's reconstruction MSE with a PCA baseline of the same dimension.
    """
    spark = panel.rows.sparkSession
    with Holdout(panel, IMPUTE_FIRST, dates) as holdout:
        moments_table = collect_bounded(
            grouped_moments(holdout.prepared(), ["split"]), "splits"
        )
        moments = {
            row.split: Moments.load(row) for row in matrices.records(moments_table)
        }
        if "train" not in moments:
            raise ValueError("The train split has no rows.")
        model = autoencoder.fit(
            holdout.prepared("train"), moments["train"], training_config
        )
        Compressor(FeatureChain(holdout.preprocessor), model).save(
            spark, model_dir, training=asdict(training_config)
        )
        encoded = panel.roles.restore(
            autoencoder.encode(holdout.prepared().drop("y"), model)
        )
        encoded = sinks.write_parquet(encoded, f"{model_dir}/encoded")

    pca_errors = [
        (
            split,
            _pca_reconstruction_error(
                moments["train"], split_moments, training_config.n_factors
            ),
        )
        for split, split_moments in moments.items()
    ]
    errors = encoded.groupBy("split").agg(
        F.count("*").alias("n_rows"), F.avg("mse").alias("mse")
    )
    comparison = errors.join(
        create_literal_table(spark, pca_errors, "split string, pca_mse double"), "split"
    )
    sinks.write_report(comparison, f"{model_dir}/errors", "split")
    return encoded


def _pca_reconstruction_error(
    train_moments: Moments, split_moments: Moments, n_components: int
) -> float:
    """Compute a split's reconstruction MSE from its moments, using the top principal components of the training set."""
    discarded_components = np.linalg.eigh(train_moments.scatter)[1][:, :-n_components]
    mean_shift = split_moments.mean - train_moments.mean
    return np.trace(
        discarded_components.T
        @ (split_moments.scatter / split_moments.n + np.outer(mean_shift, mean_shift))
        @ discarded_components
    ) / len(mean_shift)
