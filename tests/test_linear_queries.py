"""Compare the linear algebra queries with single-machine reference implementations."""

import numpy as np
import pandas as pd
import pytest

from factorloom.queries import dimensions, monitors, preparation, regressions
from factorloom.queries.ingestion_sql import FEED_NUMERIC_COERCE
from tests import brute_force as plain
from tests.brute_force import MSE_ALPHAS, TARGET, Ridge
from tests.helpers import (
    assert_same_rows,
    read_csv_folder,
    run_sql,
    read_saved_record,
    to_pandas,
)


def table(rows, columns: str) -> pd.DataFrame:
    return pd.DataFrame(list(rows), columns=columns.split())


def test_ols_forecast(spark, data_dir):
    train, valid, test, features = plain.load_labelled_splits(data_dir)
    held_out = pd.concat([valid, test])
    pred = Ridge.fit(train[features], train[TARGET], 0.0).predict(held_out)
    assert_same_rows(
        regressions.ols_forecast(spark, data_dir),
        held_out[["split", "id", "eom", TARGET]].assign(pred=pred),
    )


def test_tune_alpha_mse(spark, data_dir):
    train, valid, _, features = plain.load_labelled_splits(data_dir)
    errors, best_pos, _ = plain.tune_by_mse(train, valid, features)
    expected = [
        (pos, MSE_ALPHAS[pos], len(valid), error, pos == best_pos)
        for pos, error in enumerate(errors)
    ]
    actual = regressions.tune_alpha_mse(spark, data_dir)
    assert_same_rows(
        actual,
        table(expected, "grid_pos alpha n_valid valid_mse is_best"),
        rtol=1e-11,
        atol=0,
    )


def test_lasso_path_satisfies_kkt_conditions(spark, data_dir):
    train, _, _, features = plain.load_labelled_splits(data_dir)
    path = to_pandas(regressions.lasso_path(spark, data_dir))
    assert len(path) == 5 * (len(features) + 1)
    for (penalty, objective), terms in path.groupby(["penalty", "objective"]):
        coef = terms.set_index("term")["coef"]
        slopes = coef[features]
        residual = train[TARGET] - coef["intercept"] - train[features] @ slopes
        neg_gradient = train[features].mul(residual, axis=0).mean()
        assert abs(residual.mean()) < 1e-10
        assert np.allclose(
            neg_gradient[slopes != 0],
            penalty * np.sign(slopes[slopes != 0]),
            rtol=0,
            atol=1e-10,
        )
        assert (neg_gradient[slopes == 0].abs() <= penalty + 1e-10).all()
        assert objective == pytest.approx(
            (residual**2).mean() / 2 + penalty * slopes.abs().sum()
        )


def test_feature_count_curve(spark, data_dir):
    train, valid, test, features = plain.load_labelled_splits(data_dir)
    scores = (
        plain.monthly_ics(train, train[features], 30).mean().abs().fillna(0).round(14)
    )
    ranked_features = list(scores.sort_values(ascending=False, kind="stable").index)
    expected = []
    for n_features in (1, 5, 10, 20, len(features)):
        errors, best_pos, model = plain.tune_by_mse(
            train, valid, ranked_features[:n_features]
        )
        r2 = plain.r_squared(test[TARGET], model.predict(test), train[TARGET].mean())
        expected.append(
            (
                n_features,
                ranked_features[n_features - 1],
                MSE_ALPHAS[best_pos],
                errors[best_pos],
                r2,
            )
        )
    actual = regressions.feature_count_curve(spark, data_dir)
    assert_same_rows(
        actual, table(expected, "n_features last_feature alpha valid_mse test_oos_r2")
    )


def test_country_transfer(spark, data_dir):
    train, _, test, features = plain.load_labelled_splits(data_dir)
    train = train.dropna(subset="excntry")
    samples = [
        ("country", train_country, rows)
        for train_country, rows in train.groupby("excntry")
        if len(rows) >= 100
    ]
    expected = []
    for scope, train_country, rows in [*samples, ("pooled", "", train)]:
        model = Ridge.fit(rows[features], rows[TARGET], 100.0)
        for test_country, held_out in test.groupby("excntry"):
            y = held_out[TARGET]
            pred = model.predict(held_out)
            r2 = plain.r_squared(y, pred, train[TARGET].mean())
            expected.append(
                (
                    scope,
                    train_country,
                    test_country,
                    len(rows),
                    len(y),
                    ((y - pred) ** 2).mean(),
                    r2,
                )
            )
    columns = "scope train_country test_country n_train n_test mse oos_r2"
    assert_same_rows(
        regressions.country_transfer(spark, data_dir), table(expected, columns)
    )


def test_preprocessing_comparison(spark, data_dir):
    expected = []
    for recipe in ("impute_first", "log_first", "winsor_first"):
        train, valid, test, features = plain.load_labelled_splits(data_dir, recipe)
        errors, best_pos, model = plain.tune_by_mse(train, valid, features)
        pred = model.predict(test)
        r2 = plain.r_squared(test[TARGET], pred, train[TARGET].mean())
        ic = plain.monthly_ics(test, pred.to_frame())
        expected.append(
            (
                recipe,
                len(train),
                MSE_ALPHAS[best_pos],
                errors[best_pos],
                r2,
                ic[0].mean(),
            )
        )
    columns = "recipe n_train alpha valid_mse test_oos_r2 test_ic"
    assert_same_rows(
        regressions.preprocessing_comparison(spark, data_dir), table(expected, columns)
    )


def test_stream_score_feed(spark, data_dir):
    train, valid, _, features = plain.load_labelled_splits(data_dir)
    panel, _ = plain.load(data_dir)
    feed = run_sql(
        data_dir,
        f"SELECT * FROM ({FEED_NUMERIC_COERCE}) WHERE id IS NOT NULL AND eom IS NOT NULL",
    )
    raw_training = panel.loc[panel["year"].between(2005, 2015), features]
    raw = pd.concat([feed[features].astype(float), raw_training], ignore_index=True)
    x = plain.preprocess(raw, pd.Series(raw.index >= len(feed)), "log_first")
    expected = feed[["delivery_id", "id", "eom"]].assign(
        pred=plain.tune_by_mse(train, valid, features)[2].predict(x)
    )
    assert_same_rows(monitors.stream_score_feed(spark, data_dir), expected)


def test_tune_alpha_sharpe(spark, data_dir):
    assert_same_rows(
        regressions.tune_alpha_sharpe(spark, data_dir),
        plain.expanding_ridge(data_dir)[0],
    )


def test_expanding_ridge_forecast(spark, data_dir):
    assert_same_rows(
        regressions.expanding_ridge_forecast(spark, data_dir),
        plain.expanding_ridge(data_dir)[1],
    )


def test_top_coefficients(spark, data_dir):
    coef = plain.expanding_ridge(data_dir)[2].coef.round(15)
    top_by_side = {"largest": coef.nlargest(10), "smallest": coef.nsmallest(10)}
    expected = [
        (side, rank, *term)
        for side, top in top_by_side.items()
        for rank, term in enumerate(top.items(), 1)
    ]
    assert_same_rows(
        regressions.top_coefficients(spark, data_dir),
        table(expected, "side rank_no feature coef"),
    )


def test_ridge_path(spark, data_dir):
    expected = []
    for window in plain.rolling_windows(data_dir):
        for pos, alpha in enumerate(plain.RIDGE_ALPHAS):
            model = Ridge.fit(
                window.train[window.features], window.train[TARGET], alpha
            )
            terms = [*model.coef.items(), ("intercept", model.intercept)]
            expected += [
                (window.number, pos, term, alpha, coef) for term, coef in terms
            ]
    actual = regressions.ridge_path(spark, data_dir)
    assert_same_rows(
        actual, table(expected, "window_no grid_pos term alpha coef"), atol=1e-12
    )


def test_spearman_matrix(spark, data_dir):
    expected = (
        (window.number, window.features[a], window.features[b], value)
        for window in plain.rolling_windows(data_dir)
        for (a, b), value in np.ndenumerate(window.spearman)
    )
    actual = dimensions.spearman_matrix(spark, data_dir)
    assert_same_rows(actual, table(expected, "window_no feature_a feature_b spearman"))


def cluster_members(data_dir) -> pd.DataFrame:
    members = (
        (window.number, window.features[pos], cluster_no, len(cluster))
        for window in plain.rolling_windows(data_dir)
        for cluster_no, cluster in enumerate(window.clusters(10))
        for pos in cluster
    )
    return table(members, "window_no feature cluster_no cluster_size")


def test_feature_clusters(spark, data_dir):
    assert_same_rows(
        dimensions.feature_clusters(spark, data_dir), cluster_members(data_dir)
    )


def test_cocluster_frequency(spark, data_dir, tmp_path):
    labels = cluster_members(data_dir).pivot(
        index="window_no", columns="feature", values="cluster_no"
    )
    cocluster_counts = {
        (a, b): (labels[a] == labels[b]).sum() for a in labels for b in labels
    }
    expected = [
        (*pair, count, len(labels), count / len(labels))
        for pair, count in cocluster_counts.items()
    ]
    expected = table(expected, "feature_a feature_b n_together n_windows frequency")
    assert_same_rows(
        dimensions.cocluster_frequency(spark, data_dir, str(tmp_path)), expected
    )
    saved = read_csv_folder(tmp_path / "same_cluster_frequency").melt(
        "feature_a", None, "feature_b", "frequency"
    )
    assert_same_rows(saved, expected[["feature_a", "feature_b", "frequency"]])


def test_consensus_clusters(spark, data_dir):
    features = plain.load(data_dir)[1]
    labels = (
        cluster_members(data_dir)
        .pivot(index="feature", columns="window_no", values="cluster_no")
        .loc[features]
    )
    clusters = plain.average_linkage(
        (labels.to_numpy()[:, None] != labels.to_numpy()).mean(axis=2), 10
    )
    expected = [
        (features[pos], cluster_no, len(cluster))
        for cluster_no, cluster in enumerate(clusters)
        for pos in cluster
    ]
    actual = to_pandas(dimensions.consensus_clusters(spark, data_dir)).sort_values(
        "place"
    )
    assert_same_rows(
        actual.drop(columns="place"), table(expected, "feature cluster_no cluster_size")
    )
    assert list(actual["place"]) == list(range(len(features)))
    assert (actual["cluster_no"].diff() != 0).sum() == 10


def test_rolling_pca_scores(spark, planted_dir):
    actual = to_pandas(dimensions.rolling_pca_scores(spark, planted_dir))
    for window in plain.rolling_windows(planted_dir):
        train = window.train[window.features]
        variances, axes = plain.principal_axes(train)
        n_components = np.argmax(np.cumsum(variances) >= 0.95 * variances.sum()) + 1
        scores = (window.test[window.features] - train.mean()).to_numpy() @ axes[
            :n_components
        ].T
        window_df = actual[actual["window_no"] == window.number].drop(
            columns="window_no"
        )
        assert_same_rows(
            window_df, window.test[["id", "eom"]].assign(scores=list(scores))
        )


def test_prepare_splits_with_countries(spark, data_dir, tmp_path):
    actual = preparation.prepare_splits_with_countries(spark, data_dir, str(tmp_path))
    rows, features = plain.prepared(data_dir, "impute_first")
    countries = read_saved_record(tmp_path / "summary")["indicators"]["excntry"]
    train_countries = (
        rows.loc[rows["split"] == "train", "excntry"].drop_duplicates().sort_values()
    )
    assert list(countries.values()) == list(train_countries)[1:]
    indicators = {
        name: rows["excntry"].isin([country]).astype(float)
        for name, country in countries.items()
    }
    assert_same_rows(
        actual,
        rows[["split", "id", "eom", TARGET, *features]].join(pd.DataFrame(indicators)),
    )


def test_cluster_factors(spark, data_dir):
    expected = pd.concat(
        window.rows.assign(window_no=window.number)[
            ["window_no", "role", "id", "eom"]
        ].join(window.factors())
        for window in plain.rolling_windows(data_dir)
    )
    assert_same_rows(dimensions.cluster_factors(spark, data_dir), expected)


def test_pca_project(spark, data_dir):
    rows, features = plain.prepared(data_dir, "impute_first")
    train = rows.loc[rows["split"] == "train", features]
    scores = (rows[features] - train.mean()) @ plain.principal_axes(train)[1][:10].T
    expected = rows[["split", "id", "eom"]].join(
        scores.rename(columns=lambda i: f"pc{i + 1:02d}")
    )
    assert_same_rows(dimensions.pca_project(spark, data_dir), expected)


def test_pca_variance_dimension(spark, data_dir):
    expected = []
    for window in plain.rolling_windows(data_dir):
        variances = plain.principal_axes(window.train[window.features])[0]
        cumulative_share = np.cumsum(variances) / variances.sum()
        n_components = int(np.argmax(cumulative_share >= 0.95)) + 1
        expected.append(
            (
                window.number,
                len(window.train),
                n_components,
                cumulative_share[n_components - 1],
                cumulative_share[0],
            )
        )
    columns = "window_no n_train n_components explained_share first_share"
    assert_same_rows(
        dimensions.pca_variance_dimension(spark, data_dir), table(expected, columns)
    )


def test_tune_alpha_rolling(spark, data_dir):
    assert_same_rows(
        regressions.tune_alpha_rolling(spark, data_dir),
        plain.rolling_ridge(data_dir)[0],
    )


def test_rolling_ridge_forecast(spark, data_dir):
    assert_same_rows(
        regressions.rolling_ridge_forecast(spark, data_dir),
        plain.rolling_ridge(data_dir)[1],
    )
