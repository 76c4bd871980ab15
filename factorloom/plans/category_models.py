"""Ridge regression on numeric and categorical features: walk-forward backtesting, persistence and live scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.cluster import (
    checkpoint,
    run_concurrently,
    create_literal_table,
    broadcast_if_small,
)
from factorloom.functions.names import pack_columns, quoted
from factorloom.operators import linear, portfolio
from factorloom.operators.encoding import GroupedOneHotEncoder
from factorloom.operators.matrices import LazyVectors
from factorloom.operators.ranks import get_max_group_size
from factorloom.operators.stored_rows import (
    DatedRows,
    StoredRows,
    dated_rows_to_frame,
    should_store_blocks,
)
from factorloom.operators.windows import Fold, Schedule, count_rows_by_month
from factorloom.plans.feature_chain import FeatureChain
from factorloom.plans.holdout import MAX_CACHED_FOR_FIT
from factorloom.plans.rolling_models import (
    RIDGE_ALPHAS,
    FeatureSets,
    RollingRidge,
    all_features,
)
from factorloom.plans.walk_forward import WINDOW_KEYS, Layout, WalkForward
from factorloom.sources import sinks
from factorloom.sources.panel import Panel, SchemaError

COUNTRY_AND_SECTOR = ("excntry", "sector")


@dataclass(frozen=True)
class CategorySource:
    """Resolves categorical columns from the input (``own``) or a lookup table with one row per ``id`` (``registered``)."""

    own: list[str]
    registered: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], register: DataFrame | None
    ) -> CategorySource:
        lookup_columns = [name for name in columns if name not in df.columns]
        missing = [
            name
            for name in lookup_columns
            if register is None or name not in register.columns
        ]
        if missing:
            raise SchemaError(
                f"Neither the rows nor the register of stocks has the category columns {missing}."
            )
        input_columns = [name for name in columns if name not in lookup_columns]
        if not lookup_columns:
            return cls(input_columns, None)
        n_bytes = F.octet_length(
            F.array_join(pack_columns(lookup_columns, "string"), "")
        )
        return cls(
            input_columns,
            broadcast_if_small(
                register.select("id", *map(quoted, lookup_columns)), n_bytes
            ),
        )

    def complete(self, df: DataFrame) -> DataFrame:
        """Left join the lookup columns on ``id``. They are null for unmatched stocks."""
        return df if self.registered is None else df.join(self.registered, "id", "left")


class CategoryWindows(WalkForward):
    """Walk-forward windows that append one-hot encoded categories, fitted on each window's training rows.

    With ``live``, the evaluation windows are replaced by a single window that trains on the latest months.
    One pass computes the row counts and categories of all months. Prepared rows are read once, so they are not cached.
    """

    def __init__(
        self,
        panel: Panel,
        layout: Layout,
        columns: Sequence[str],
        register: DataFrame | None,
        live: bool = False,
    ):
        if not columns:
            raise ValueError("Name at least one category column.")
        self.columns = columns
        self.source = CategorySource.of(panel.rows, columns, register)
        numeric_panel = panel.with_features(
            [name for name in panel.features if name not in columns]
        )
        grouped = self.source.complete(panel.labelled().rows).groupBy(
            *map(quoted, dict.fromkeys(["eom", *columns]))
        )
        self._monthly = checkpoint(grouped.agg(F.count("*").alias("_n_rows")))
        passthrough_columns = [quoted(name) for name in self.source.own]
        monthly_counts = count_rows_by_month(self._monthly, "_n_rows")
        n_rows = sum(monthly_counts.values())
        super().__init__(
            numeric_panel,
            layout,
            carry=passthrough_columns,
            month_rows=monthly_counts,
            n_rows=n_rows,
            max_bytes=MAX_CACHED_FOR_FIT,
        )
        if live:
            last_fold = self.schedule.folds[-1]
            live_fold = Fold(
                last_fold.window_no + 1,
                (last_fold.train + last_fold.test)[-layout.train_months :],
                (),
            )
            self.schedule = Schedule((*self.tuning.folds, live_fold))
            self.evaluation = Schedule((live_fold,))

    @cached_property
    def indicators(self) -> GroupedOneHotEncoder:
        return GroupedOneHotEncoder.fit(
            self.schedule.assign(self._monthly, "train"), self.columns, WINDOW_KEYS
        )

    @cached_property
    def chain(self) -> FeatureChain:
        """Fit the preprocessor and encoder concurrently, unless rows are stored, which requires the encoder first."""
        if self.stored:
            return FeatureChain(self.preprocessor, self.indicators)
        return FeatureChain(
            *run_concurrently(
                self.spark, [lambda: self.preprocessor, lambda: self.indicators]
            )
        )

    @cached_property
    def stored(self) -> StoredRows | None:
        """The stored training rows. Duplicate lookup IDs duplicate the model's rows, so preprocessing then needs its own copy."""
        lookup_df = self.source.registered
        if self._coded and (
            lookup_df is None or get_max_group_size(lookup_df, ["id"]) <= 1
        ):
            return self._coded.where(F.col("role") == "train")
        return super().stored

    @property
    def train(self) -> DataFrame:
        return self.prepared("train")

    @property
    def test(self) -> DataFrame:
        return self.prepared("test")

    def training(self, schedule: Schedule | None = None) -> DataFrame | LazyVectors:
        return (
            self._prepare_stored(schedule or self.schedule, "train")
            if self.stored
            else super().training(schedule)
        )

    def rows_of(self, schedule: Schedule, role: str) -> DataFrame:
        """Return the rows for ``role``. Tuning windows read from the stored copy if there is one, which has no ``id``."""
        if self.stored and schedule is self.tuning:
            return dated_rows_to_frame(
                self._prepare_stored(schedule, role), WINDOW_KEYS
            )
        return super().rows_of(schedule, role)

    def width(self, window_no: int) -> int:
        return len(self.features) + len(
            self.chain.indicators.column_names((window_no,))
        )

    def _prepare(self, schedule: Schedule, *roles: str) -> DataFrame:
        assigned_df = schedule.assign(self.source.complete(self.rows), *roles)
        return self.chain.transform(assigned_df).drop(
            *self.columns, "n_indicators", "hot"
        )

    def _prepare_stored(self, schedule: Schedule, role: str) -> LazyVectors:
        stored_rows = self._coded.where(schedule.contains() & (F.col("role") == role))
        return self.indicators.append_to_coded(
            self.preprocessor.transform_stored(stored_rows)
        )

    @cached_property
    def _coded(self) -> DatedRows | None:
        """The raw training and tuning rows, each stored once with its category codes, or None for small inputs."""
        if not should_store_blocks(
            self, sum(self.train_sizes.values()) * len(self.features)
        ):
            return None
        fit_schedule = Schedule(
            (
                *self.tuning.folds,
                *(replace(fold, test=()) for fold in self.evaluation.folds),
            )
        )
        return DatedRows.store(
            *fit_schedule.parts_by_role(self.source.complete(self.rows)),
            WINDOW_KEYS,
            **self.indicators.codes(),
        )


@dataclass(frozen=True)
class SavedRidgeModel:
    """A fitted feature ``chain``, plus the ridge coefficients and training period of each of the ``windows``."""

    chain: FeatureChain
    alpha: float
    windows: list[dict]

    @classmethod
    def fit(
        cls, data: CategoryWindows, alphas: Sequence[float] = RIDGE_ALPHAS
    ) -> SavedRidgeModel:
        """Fit one model per evaluation window, all using the alpha that scores best on the tuning windows."""
        ridge = RollingRidge(
            data, FeatureSets.of({"all": all_features(data)}), tuple(alphas)
        )
        best_alpha = ridge.scores.where("is_best").first()["alpha"]
        bounds = data.evaluation.bounds(data.spark)
        models_df = bounds.join(
            ridge.models.where(F.col("alpha") == best_alpha), WINDOW_KEYS
        ).orderBy(*WINDOW_KEYS)
        windows = sinks.collect_records(
            models_df.select(
                *WINDOW_KEYS, "train_start", "train_end", "intercept", "coef"
            )
        )
        return cls(
            data.chain.only(set(zip(data.evaluation.numbers))), best_alpha, windows
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model. The ``model`` record is cleared first and written last, so it is never paired with another fit's chain."""
        sinks.write_record(spark, {}, f"{model_dir}/model")
        self.chain.save(spark, model_dir)
        sinks.write_record(
            spark, {"alpha": self.alpha, "windows": self.windows}, f"{model_dir}/model"
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SavedRidgeModel:
        record = sinks.read_record(spark, f"{model_dir}/model")
        if not record:
            raise FileNotFoundError(f"No complete model has been saved in {model_dir}.")
        return cls(
            FeatureChain.load(spark, model_dir), record["alpha"], record["windows"]
        )

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score raw rows that have a ``window_no``, returning the ``keep`` columns, one-hot indices and ``pred``.

        ``<column>_index`` is the category's index among the window's ``n_indicators`` one-hot columns, or null.
        """
        model_rows = [
            (window["window_no"], window["intercept"], window["coef"])
            for window in self.windows
        ]
        models_df = create_literal_table(
            df.sparkSession,
            model_rows,
            "window_no int, intercept double, coef array<double>",
        )
        index_columns = [
            F.get("hot", pos).alias(f"{name}_index")
            for pos, name in enumerate(self.chain.indicators.columns)
        ]
        scored_df = linear.predict(self.chain.inputs(df, keep), models_df, WINDOW_KEYS)
        return scored_df.select("row.*", "n_indicators", *index_columns, "pred")


def forecast_with_categories(
    panel: Panel,
    model_dir: str,
    columns: Sequence[str] = COUNTRY_AND_SECTOR,
    register: DataFrame | None = None,
    layout: Layout = Layout(),
    alphas: Sequence[float] = RIDGE_ALPHAS,
) -> DataFrame:
    """Fit and save a model for each evaluation window, then reload it to score that window's test rows."""
    spark = panel.rows.sparkSession
    with CategoryWindows(panel, layout, columns, register) as data:
        SavedRidgeModel.fit(data, alphas).save(spark, model_dir)
    test_df = data.evaluation.assign(data.source.complete(data.panel.rows), "test")
    return panel.roles.restore(
        SavedRidgeModel.load(spark, model_dir).score(
            test_df, [*WINDOW_KEYS, "id", "eom", "y"]
        )
    )


def train_live_model(
    panel: Panel,
    model_dir: str,
    columns: Sequence[str] = COUNTRY_AND_SECTOR,
    register: DataFrame | None = None,
    layout: Layout = Layout(),
    alphas: Sequence[float] = RIDGE_ALPHAS,
) -> None:
    """Fit and save one model on the latest labelled months, tuned as in :func:`forecast_with_categories`."""
    with CategoryWindows(panel, layout, columns, register, live=True) as data:
        SavedRidgeModel.fit(data, alphas).save(data.spark, model_dir)


def build_live_portfolio(
    new_rows: DataFrame,
    model_dir: str,
    output_path: str,
    register: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score the raw ``new_rows`` dated after the saved model's ``train_end``, and compute rank weights per month.

    The rows need ``id`` and ``eom``, but no target. Writes a table partitioned by month and returns its contents.
    """
    spark = new_rows.sparkSession
    model = SavedRidgeModel.load(spark, model_dir)
    window_no = model.windows[-1]["window_no"]
    train_end = date.fromisoformat(model.windows[-1]["train_end"])
    scoring_df = new_rows.where(F.col("eom") > train_end).withColumns(
        {
            "eom": F.last_day("eom"),
            "window_no": F.lit(window_no),
            "train_end": F.lit(train_end),
        }
    )
    scoring_df = CategorySource.of(
        scoring_df, model.chain.indicators.columns, register
    ).complete(scoring_df)
    output_columns = ["id", "eom", *keep, "train_end"]
    weights = portfolio.rank_weights(
        checkpoint(
            model.score(scoring_df, output_columns).select(
                *map(quoted, output_columns), "pred"
            )
        ),
        ["eom"],
    )
    sinks.write_months(weights, output_path, keep_others=False)
    return sinks.read_parquet_with_schema(spark, output_path, weights.schema)
