import numpy as np
import pandas as pd
import pytest

from factorloom.operators import autoencoder
from factorloom.operators.autoencoder import Autoencoder, Training
from factorloom.operators.moments import Moments
from factorloom.plans.compression import Compressor
from factorloom.queries import dimensions
from factorloom.sources.tables import read_table
from tests import brute_force as plain
from tests.helpers import assert_same_rows, read_csv_folder, to_pandas, to_spark


def sample_curve_points(n_rows: int) -> np.ndarray:
    t = np.random.default_rng(0).uniform(-2, 2, n_rows)
    return np.column_stack([2 * t, t**2, np.sin(2 * t)])


def test_gradient_matches_finite_differences():
    x = sample_curve_points(20)
    sample_weights = np.arange(20.0)
    model = Autoencoder.of_components(Moments.of(x), Training(2, 3))
    params = np.random.default_rng(1).normal(size=len(model.flat()))

    def evaluate(weights):
        return model.with_weights(weights).error_and_gradient(x, sample_weights)

    numeric_grad = [
        (evaluate(params + step)[0] - evaluate(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    np.testing.assert_allclose(evaluate(params)[1:], numeric_grad, rtol=1e-5, atol=1e-4)


def test_single_factor_fits_curve_regardless_of_partitioning(spark):
    x = np.vstack([sample_curve_points(400), *[sample_curve_points(1)] * 200])
    config = Training(n_factors=1, hidden=8, passes=30)
    first, second = (
        autoencoder.fit(
            to_spark(spark, {"x": rows}, n_partitions), Moments.of(rows), config
        )
        for rows, n_partitions in ((x, 2), (x[::-1], 5))
    )
    np.testing.assert_array_equal(first.flat(), second.flat())
    pca_error = plain.principal_axes(pd.DataFrame(x))[0][1:].sum()
    assert (
        (first.decoder.apply(first.encoder.apply(x)) - x) ** 2
    ).sum() < 0.5 * pca_error


def test_autoencoder_factors(spark, data_dir, tmp_path):
    encoded = to_pandas(dimensions.autoencoder_factors(spark, data_dir, str(tmp_path)))
    (rows, features), compressor = plain.prepared(
        data_dir, "impute_first"
    ), Compressor.load(spark, str(tmp_path))
    factors = compressor.model.encoder.forward(rows[features].to_numpy())[0]
    reconstructed = compressor.model.decoder.forward(factors)[0]
    expected = rows[["split", "id", "eom"]].assign(
        factors=list(factors), rebuilt=list(reconstructed)
    )
    assert_same_rows(
        encoded,
        expected.assign(mse=((rows[features] - reconstructed) ** 2).mean(axis=1)),
        atol=1e-8,
    )

    train = rows.query("split == 'train'")[features]
    residual_scores = (rows[features] - train.mean()) @ plain.principal_axes(train)[1][
        10:
    ].T
    pca_mse = (residual_scores**2).sum(axis=1).groupby(rows["split"]).mean() / len(
        features
    )
    errors = read_csv_folder(tmp_path / "errors").set_index("split")
    assert dict(errors["pca_mse"]) == pytest.approx(dict(pca_mse))
    assert (
        errors.loc["train", "mse"] < 0.95 * pca_mse["train"]
        and errors.loc["test", "mse"] < 1.1 * pca_mse["test"]
    )

    new_df = read_table(spark, data_dir, "stock_panel").where("eom = '2020-06-30'")
    actual = compressor.encode(new_df, ["id", "eom"])
    assert_same_rows(
        actual,
        encoded[encoded["eom"].astype(str) == "2020-06-30"].drop(columns="split"),
        rtol=0,
        atol=0,
    )
