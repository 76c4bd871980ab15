"""Single-machine reference implementations of the studies that process one window and one model at a time."""

from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations

import numpy as np
import pandas as pd

TARGET = "ret_exc_lead1m"
RIDGE_ALPHAS = np.logspace(-2, 10, 24)
MSE_ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0]


@cache
def load(data_dir: str) -> tuple[pd.DataFrame, list[str]]:
    panel = pd.read_parquet(f"{data_dir}/stock_panel.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    year = pd.to_datetime(panel["eom"]).dt.year
    split = np.select([year <= 2015, year <= 2018], ["train", "valid"], "test")
    return panel.assign(year=year, split=split), list(panel.columns[4:])


def preprocess(values: pd.DataFrame, is_train: pd.Series, recipe: str) -> pd.DataFrame:
    def apply_signed_log(x, is_skewed):
        return x.apply(
            lambda column: (
                np.sign(column) * np.log1p(column.abs())
                if is_skewed[column.name]
                else column
            )
        )

    def impute(x):
        return x.fillna(x[is_train].quantile(0.5))

    def winsorise(x):
        return x.clip(x[is_train].quantile(0.01), x[is_train].quantile(0.99), axis=1)

    if recipe == "impute_first":
        x = impute(values)
        x = winsorise(apply_signed_log(x, x[is_train].skew().abs() > 10))
    elif recipe == "log_first":
        x = impute(
            winsorise(apply_signed_log(values, values[is_train].skew().abs() >= 1))
        )
    else:
        x = impute(winsorise(values))
    has_variance = x[is_train].nunique() > 1
    return (
        (x - x[is_train].mean()) / x[is_train].std(ddof=0).where(has_variance)
    ).fillna(0.0)


def with_log_size(
    panel: pd.DataFrame, features: list[str]
) -> tuple[pd.DataFrame, list[str]]:
    labelled_df = panel.dropna(subset=TARGET)
    return labelled_df.assign(log_me=np.log1p(labelled_df["me"].clip(lower=0))), [
        *features[1:],
        "log_me",
    ]


@cache
def prepared(data_dir: str, recipe: str) -> tuple[pd.DataFrame, list[str]]:
    panel, features = load(data_dir)
    if recipe == "winsor_first":
        panel, features = with_log_size(panel, features)
    else:
        panel = panel[panel["year"].between(2005, 2024)]
    return (
        panel.assign(**preprocess(panel[features], panel["split"] == "train", recipe)),
        features,
    )


def load_labelled_splits(data_dir: str, recipe: str = "log_first") -> tuple:
    df, features = prepared(data_dir, recipe)
    df = df[df["year"].between(2005, 2024)].dropna(subset=TARGET)
    return *(df[df["split"] == split] for split in ("train", "valid", "test")), features


@dataclass
class Ridge:
    intercept: float
    coef: pd.Series

    @classmethod
    def fit(cls, x: pd.DataFrame, y: pd.Series, alpha: float) -> "Ridge":
        """Fit by least squares on a design matrix augmented with one penalty row per feature."""
        design = np.vstack([x - x.mean(), np.sqrt(alpha) * np.eye(x.shape[1])])
        coef = np.linalg.lstsq(
            design, np.r_[y - y.mean(), np.zeros(x.shape[1])], rcond=1e-10
        )[0]
        return cls(y.mean() - x.mean() @ coef, pd.Series(coef, x.columns))

    def predict(self, df: pd.DataFrame) -> pd.Series:
        return (df[self.coef.index] * self.coef).sum(axis=1) + self.intercept


def predict_boosted_trees(
    x: np.ndarray,
    y: np.ndarray,
    x_test: np.ndarray,
    bin_edges: np.ndarray,
    max_depth: int,
    min_leaf: int,
):
    """Predict ``x_test`` with 200 boosted trees, grown node by node, that split each feature at its 32 ``bin_edges``."""
    bins = (np.vstack([x, x_test])[:, :, None] > bin_edges).sum(axis=2)
    flat_bins = bins + 32 * np.arange(x.shape[1])
    pred = np.full(len(bins), y.mean())

    def grow_node(indices: np.ndarray, remaining_depth: int) -> None:
        train_indices = indices[indices < len(y)]
        residual = y[train_indices] - pred[train_indices]
        if remaining_depth:
            n_left, left_sum = (
                np.bincount(flat_bins[train_indices].ravel(), weights, 32 * x.shape[1])
                .reshape(-1, 32)
                .cumsum(axis=1)
                for weights in (None, np.repeat(residual - residual.mean(), x.shape[1]))
            )
            n_right = len(train_indices) - n_left
            gains = (
                (np.minimum(n_left, n_right) >= min_leaf)
                * left_sum**2
                / np.maximum(n_left * n_right, 1)
            )
            if gains.any():
                feature, split_bin = divmod(gains.argmax(), 32)
                for child_mask in (
                    bins[indices, feature] <= split_bin,
                    bins[indices, feature] > split_bin,
                ):
                    grow_node(indices[child_mask], remaining_depth - 1)
                return
        pred[indices] += 0.05 * residual.mean()

    for _ in range(200):
        grow_node(np.arange(len(bins)), max_depth)
    return pred[len(y) :]


def tune_by_mse(
    train: pd.DataFrame, valid: pd.DataFrame, features: list[str]
) -> tuple[list[float], int, Ridge]:
    models = [Ridge.fit(train[features], train[TARGET], alpha) for alpha in MSE_ALPHAS]
    errors = [((valid[TARGET] - model.predict(valid)) ** 2).mean() for model in models]
    return errors, int(np.argmin(errors)), models[np.argmin(errors)]


def r_squared(y: pd.Series, pred: pd.Series, baseline) -> float:
    return 1 - ((y - pred) ** 2).sum() / ((y - baseline) ** 2).sum()


def rank_weights(df: pd.DataFrame, pred: pd.Series, eps: float = 1e-8) -> pd.Series:
    def scale_to_unit_gross(weights):
        return (
            weights / (weights.abs().groupby(df["eom"]).transform("sum") + eps)
        ).fillna(0.0)

    ranks = pred.groupby(df["eom"]).rank()
    return scale_to_unit_gross(
        scale_to_unit_gross(ranks - ranks.groupby(df["eom"]).transform("mean")).clip(
            -0.05, 0.05
        )
    )


def rank_returns(df: pd.DataFrame, pred: pd.Series, eps: float = 1e-8) -> pd.Series:
    return (rank_weights(df, pred, eps) * df[TARGET]).groupby(df["eom"]).sum()


def monthly_ics(
    df: pd.DataFrame, signals: pd.DataFrame, min_rows: int = 2
) -> pd.DataFrame:
    def centred_ranks(values):
        ranks = values.groupby(df["eom"]).rank()
        return ranks - ranks.groupby(df["eom"]).transform("mean")

    def sum_by_month(values):
        return values.groupby(df["eom"]).sum()

    a = centred_ranks(signals)
    b = centred_ranks(df[TARGET])
    ics = sum_by_month(a.mul(b, axis=0)) / np.sqrt(
        sum_by_month(a * a).mul(sum_by_month(b * b), axis=0)
    )
    return ics[df.groupby("eom").size() >= min_rows]


def annualise_returns(
    returns: pd.Series, ddof: int = 1, flat: float = np.nan
) -> list[float]:
    ann_ret = 12 * returns.mean()
    ann_vol = np.sqrt(12) * returns.std(ddof=ddof)
    return [ann_ret, ann_vol, ann_ret / ann_vol if ann_vol > 0 else flat]


def principal_axes(x: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, axes = np.linalg.svd(x - x.mean(), full_matrices=False)
    return singular_values**2, np.array(
        [axis * np.sign(axis[np.abs(axis) > 1e-9][0]) for axis in axes]
    )


def average_linkage(distance: np.ndarray, n_clusters: int) -> list[list[int]]:
    clusters, linkage = [(pos,) for pos in range(len(distance))], cache(
        lambda a, b: distance[np.ix_(a, b)].mean()
    )
    while len(clusters) > n_clusters:
        min_distance = min(linkage(a, b) for a, b in combinations(clusters, 2))
        a, b = next(
            pair
            for pair in combinations(clusters, 2)
            if linkage(*pair) <= min_distance + 1e-12
        )
        clusters = sorted({*clusters, tuple(sorted(a + b))} - {a, b})
    return [list(cluster) for cluster in clusters]


@dataclass(eq=False)
class RollingWindow:
    number: int
    rows: pd.DataFrame
    features: list[str]

    @cached_property
    def train(self) -> pd.DataFrame:
        return self.rows[self.rows["role"] == "train"]

    @cached_property
    def test(self) -> pd.DataFrame:
        return self.rows[self.rows["role"] == "test"]

    @property
    def is_tuning(self) -> bool:
        return self.test["year"].max() < 2019

    @cached_property
    def spearman(self) -> np.ndarray:
        matrix = self.train[self.features].rank().corr().fillna(0.0).to_numpy()
        np.fill_diagonal(matrix, 1.0)
        return matrix

    @cache
    def clusters(self, n_clusters: int = 10) -> list[list[int]]:
        return average_linkage(1 - np.abs(self.spearman), n_clusters)

    @cache
    def factors(self, n_clusters: int = 10, method: str = "mean+pc1") -> pd.DataFrame:
        columns = {}
        for cluster_no, cluster in enumerate(self.clusters(n_clusters)):
            names = [self.features[pos] for pos in cluster]
            mean = self.rows[names].mean(axis=1)
            leading_axis = principal_axes(self.train[names])[1][0]
            component = (
                (self.rows[names] - self.train[names].mean()) * leading_axis
            ).sum(axis=1)
            for kind in method.split("+"):
                columns[f"cl{cluster_no:02d}_{kind}"] = (
                    component if kind == "pc1" and len(names) > 1 else mean
                )
        return pd.DataFrame(columns)

    def forecast(self, x: pd.DataFrame, alpha: float) -> pd.Series:
        return Ridge.fit(x.loc[self.train.index], self.train[TARGET], alpha).predict(
            x.loc[self.test.index]
        )


@cache
def rolling_windows(
    data_dir: str, train: int = 24, test: int = 12, step: int = 12
) -> list[RollingWindow]:
    panel, features = load(data_dir)
    panel = panel.dropna(subset=TARGET)
    months = sorted(panel["eom"].unique())
    last_start = len(months) - train - test
    windows = []
    for window_no, start in enumerate(
        sorted({*range(0, last_start, step), last_start}) if last_start >= 0 else []
    ):
        window_df = panel[panel["eom"].isin(months[start : start + train + test])]
        is_train = window_df["eom"] < months[start + train]
        x = preprocess(window_df[features], is_train, "impute_first")
        window_df = window_df.assign(role=np.where(is_train, "train", "test"), **x)
        windows.append(RollingWindow(window_no, window_df, features))
    return windows


@cache
def rolling_ridge(
    data_dir: str, sizes: tuple = (), n_clusters: int = 10, method: str = "mean+pc1"
) -> tuple:
    """Return the tuning scores, evaluation forecasts and monthly returns of the rolling-window ridge study."""
    windows = rolling_windows(data_dir, *sizes)
    tuning_windows = [w for w in windows if w.is_tuning]
    eval_windows = [w for w in windows if not w.is_tuning]
    feature_sets = {
        "all": lambda w: w.rows[w.features],
        "pca": lambda w: w.factors(n_clusters, method),
    }
    scores, best_alphas = [], {}
    for name, get_features in feature_sets.items():
        mean_sharpes = [
            np.mean(
                [
                    annualise_returns(
                        rank_returns(w.test, w.forecast(get_features(w), alpha)),
                        flat=0.0,
                    )[2]
                    for w in tuning_windows
                ]
            )
            for alpha in RIDGE_ALPHAS
        ]
        best_pos = next(
            pos
            for pos, mean in enumerate(mean_sharpes)
            if mean >= max(mean_sharpes) - 1e-9
        )
        best_alphas[name] = RIDGE_ALPHAS[best_pos]
        scores += [
            (name, pos, RIDGE_ALPHAS[pos], len(tuning_windows), mean, pos == best_pos)
            for pos, mean in enumerate(mean_sharpes)
        ]

    forecasts, returns = [], []
    for w in eval_windows:
        preds = {
            f"ridge_{name}": w.forecast(get_features(w), best_alphas[name])
            for name, get_features in feature_sets.items()
        }
        test_df = w.test[["id", "eom", TARGET]].assign(y_null=w.train[TARGET].mean())
        test_df.insert(0, "window_no", w.number)
        forecasts.append(test_df.join(pd.DataFrame(preds).add_prefix("pred_")))
        returns_by_model = {
            model: rank_returns(w.test, pred) for model, pred in preds.items()
        }
        returns.append(
            pd.DataFrame(
                returns_by_model | {"market": w.test.groupby("eom")[TARGET].mean()}
            )
        )
    stacked_df = (
        pd.concat(returns)
        .rename_axis(columns="model")
        .stack()
        .rename("ret")
        .reset_index()
    )
    stacked_df = stacked_df[pd.to_datetime(stacked_df["eom"]).dt.year >= 2019]
    monthly_df = (
        stacked_df.groupby(["model", "eom"])["ret"]
        .agg(n_windows="size", ret="mean")
        .reset_index()
    )
    monthly_df["cum_ret"] = (1 + monthly_df["ret"]).groupby(
        monthly_df["model"]
    ).cumprod() - 1
    columns = [
        "feature_set",
        "grid_pos",
        "alpha",
        "n_windows",
        "mean_sharpe",
        "is_best",
    ]
    return (
        pd.DataFrame(scores, columns=columns),
        pd.concat(forecasts, ignore_index=True),
        monthly_df,
    )


@cache
def expanding_ridge(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame, Ridge]:
    """Return the tuning scores, yearly forecasts and final model of the expanding-window ridge study."""
    df, features = prepared(data_dir, "winsor_first")
    train = df[df["split"] == "train"]
    valid = df[df["split"] == "valid"]
    scores = []
    for pos, alpha in enumerate(np.logspace(2, 8, 7)):
        pred = Ridge.fit(train[features], train[TARGET], alpha).predict(valid)
        scores.append(
            (pos, alpha, *annualise_returns(rank_returns(valid, pred, eps=0), flat=0))
        )
    scores = pd.DataFrame(
        scores, columns=["grid_pos", "alpha", "ann_ret", "ann_vol", "sharpe"]
    )
    best_pos = (scores["sharpe"] >= scores["sharpe"].max() - 1e-9).idxmax()
    alpha, (panel, _), forecasts = (
        scores["alpha"][best_pos],
        with_log_size(*load(data_dir)),
        [],
    )
    for year in sorted(set(panel["year"]) & set(range(2019, 2025))):
        window_df = panel[panel["year"] <= year]
        is_train = window_df["year"] < year
        x = preprocess(window_df[features], is_train, "winsor_first")
        y = window_df.loc[is_train, TARGET]
        model = Ridge.fit(x[is_train], y, alpha)
        test_df = window_df.loc[~is_train, ["id", "eom", TARGET]]
        forecasts.append(
            test_df.assign(alpha=alpha, pred=model.predict(x), y_null=y.mean())
        )
    return scores.assign(is_best=scores.index == best_pos), pd.concat(forecasts), model
