from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from factorloom import cli
from factorloom.operators.stacking import minimise_on_simplex
from factorloom.queries import portfolios, regressions
from tests import brute_force as plain
from tests.helpers import (
    assert_same_rows,
    read_csv_folder,
    read_saved_record,
    write_tables,
)
from tests.synthetic import TARGET, make_synthetic_panel


def brute_force_weights(errors: np.ndarray) -> np.ndarray:
    """Find the minimum-norm optimal stacking weights by enumerating every non-empty subset of models."""
    n_models, candidates = errors.shape[1], []
    gram = errors.T @ errors / max((errors**2).sum(), 1e-300)
    for support in (
        list(subset)
        for size in range(n_models)
        for subset in combinations(range(n_models), size + 1)
    ):
        kkt_matrix = np.pad(gram[np.ix_(support, support)], (0, 1), constant_values=1)
        kkt_matrix[-1, -1] = 0
        weights = np.zeros(n_models)
        weights[support] = np.linalg.pinv(kkt_matrix, 1e-12)[:-1, -1]
        if weights.min() > -1e-12:
            candidates.append(weights)
    min_loss = min(weights @ gram @ weights for weights in candidates)
    return min(
        (
            weights
            for weights in candidates
            if weights @ gram @ weights < min_loss + 1e-13
        ),
        key=np.linalg.norm,
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 50])
def test_stacking_weights_match_minimum_norm_optimum(n_rows):
    rng = np.random.default_rng(n_rows)
    for trial in range(60):
        errors = rng.normal(size=(n_rows, 1)) + rng.normal(
            size=(n_rows, 5)
        ) * rng.random(5)
        errors[:, 4] = [errors[:, 4], errors[:, 0], errors[:, :2].mean(axis=1), 0][
            trial % 4
        ]
        np.testing.assert_allclose(
            minimise_on_simplex(errors.T @ errors),
            brute_force_weights(errors),
            atol=1e-7,
        )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_ensemble_backtest(spark, request, tables, tmp_path):
    input_dir = request.getfixturevalue(tables)
    rows = pd.read_parquet(f"{input_dir}/forecasts.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    rows = rows.dropna(subset=[TARGET, "y_null"])
    preds = rows.filter(like="pred_").apply(
        lambda column: column.fillna(rows["y_null"])
    )
    expected = []
    for window_no, window in rows.groupby("window_no"):
        past_errors = preds.sub(rows[TARGET], axis=0)[
            rows["eom"] < window["eom"].min()
        ].to_numpy()
        for method, n_train, weights in (
            ("average", 0, np.full(5, 0.2)),
            ("stacked", len(past_errors), brute_force_weights(past_errors)),
        ):
            combined = (preds.loc[window.index] * weights).sum(axis=1)
            demeaned = combined - combined.groupby(window["eom"]).transform("mean")
            pnl, gross = (
                values.groupby(window["eom"]).sum()
                for values in (demeaned * window[TARGET], demeaned.abs())
            )
            ann_ret, _, sharpe = plain.annualise_returns(
                (pnl / gross).fillna(0.0), flat=0.0
            )
            y, y_null = window[TARGET], window["y_null"]
            r2 = plain.r_squared(y, combined, y_null) if any(y != y_null) else None
            expected.append(
                (window_no, method, n_train, len(window), *weights, r2, ann_ret, sharpe)
            )

    actual = portfolios.ensemble_backtest(spark, input_dir, str(tmp_path))
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), rtol=1e-6, atol=1e-9
    )
    saved = pd.read_parquet(tmp_path / "combined")
    assert len(saved) == len(rows) and list(saved.filter(like="pred_")) == [
        "pred_average",
        "pred_stacked",
    ]


def test_scorecard_command_accepts_custom_columns_and_validates_models(
    spark, tiny_dir, tmp_path, capsys
):
    renamed = pd.read_parquet(f"{tiny_dir}/forecasts.parquet").rename(
        columns={TARGET: "next", "eom": "day"}
    )
    command = f"scorecard --forecasts {write_tables(tmp_path, given=renamed)}/given.parquet --output {tmp_path}"
    command += " --target-column next --date-column day"
    cli.main(command.split())
    assert list(read_csv_folder(tmp_path / "scorecard")["model"]) == [
        "value",
        "trend",
        "blend",
        "rating",
        "sparse",
    ]
    with pytest.raises(SystemExit):
        cli.main(f"{command} --models blend Trend".split())
    assert "pred_Trend" in capsys.readouterr().err


def test_costs_command_saves_gross_and_net_performance(spark, tiny_dir, tmp_path):
    input_args = f"--forecasts {tiny_dir}/forecasts.parquet --panel {tiny_dir}/stock_panel.parquet"
    cli.main(f"costs {input_args} --output {tmp_path}".split())
    monthly, summary = (
        read_csv_folder(tmp_path / name).query("model == 'blend'")
        for name in ("monthly", "summary")
    )
    for _, series, *metrics in summary.itertuples(index=False):
        assert metrics == pytest.approx(
            [monthly["turnover"].mean(), *plain.annualise_returns(monthly[series])]
        )
    assert list(summary["series"]) == ["gross_ret", "net_ret"]


def test_outperformance_classifier(spark, data_dir, tmp_path):
    *splits, features = plain.load_labelled_splits(data_dir)
    rows = pd.concat(splits)
    rows["outperforms"] = rows[TARGET] > rows.groupby("eom")[TARGET].transform("median")
    x = np.insert(rows[features].to_numpy(), 0, 1, axis=1)
    label = rows["outperforms"].to_numpy()
    train, valid, test = (
        rows["split"].to_numpy() == split for split in ("train", "valid", "test")
    )

    def fit_predict_proba(alpha: float) -> np.ndarray:
        """Return logistic regression probabilities, using gradient descent scaled by an upper bound on the Hessian."""
        penalty = 2 * alpha * np.diag(np.arange(x.shape[1]) > 0)
        coef = np.zeros(x.shape[1])
        preconditioner = np.linalg.inv(x[train].T @ x[train] / 4 + penalty)
        for _ in range(100):
            coef -= preconditioner @ (
                (1 / (1 + np.exp(-x[train] @ coef)) - label[train]) @ x[train]
                + penalty @ coef
            )
        return 1 / (1 + np.exp(-x @ coef))

    probabilities = [fit_predict_proba(alpha) for alpha in plain.MSE_ALPHAS]
    losses = [-np.log(np.where(label, prob, 1 - prob)) for prob in probabilities]
    best_idx = np.argmin([loss[valid].mean() for loss in losses])
    actual = regressions.outperformance_classifier(spark, data_dir, str(tmp_path))
    assert_same_rows(
        actual,
        rows.assign(prob=probabilities[best_idx]).loc[~train, actual.columns],
        rtol=1e-6,
    )

    summary = read_saved_record(tmp_path / "summary")
    assert list(summary["valid_log_loss"].values()) == pytest.approx(
        [loss[valid].mean() for loss in losses]
    )
    assert summary["chosen_alpha"] == plain.MSE_ALPHAS[best_idx]
    assert summary["test_log_loss"] == pytest.approx(losses[best_idx][test].mean())
    assert summary["test_accuracy"] == pytest.approx(
        ((probabilities[best_idx] > 0.5) == label)[test].mean()
    )


def test_classifier_requires_both_classes(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, stock_panel=make_synthetic_panel(3).assign(**{TARGET: 0.01})
    )
    with pytest.raises(ValueError, match="above their month's median"):
        regressions.outperformance_classifier(spark, input_dir)
