"""Run a factorloom job. Paths may be local, or any URI that the Spark session can reach."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.cluster import run_concurrently, tune_session
from factorloom.functions.splits import DEFAULT_SPLITS, STUDY_SPLITS, SplitDates
from factorloom.operators import association, factors, liquidity, profiling
from factorloom.operators.autoencoder import Training
from factorloom.operators.boosting import Boosting
from factorloom.operators.recipes import RECIPES
from factorloom.operators.selection import Selector
from factorloom.operators.stability import FeatureWeighting, Robustness
from factorloom.operators.trading_costs import DEFAULT_SPREAD
from factorloom.operators.windows import TooFewMonths
from factorloom.plans import (
    baseline,
    category_models,
    compression,
    forecast_studies,
    holdout,
    outperformance,
    panel_store,
    prepared_splits,
    saved_returns,
    scoring,
    sweep,
    tree_model,
)
from factorloom.plans.expanding import ExpandingSettings, run_expanding_backtest
from factorloom.plans.rolling_backtest import STUDIES, ModelSettings, Run, backtest
from factorloom.plans.stability_study import StabilitySettings, run_stability_study
from factorloom.plans.walk_forward import Layout, WalkForward, build_window_calendar
from factorloom.sources import return_files, sinks
from factorloom.sources.feed import get_value_columns
from factorloom.sources.forecasts import get_model_names
from factorloom.sources.panel import Panel, Roles, SchemaError, with_month_ends
from factorloom.sources.tables import read_parquet
from factorloom.streaming import feed, forecasts
from factorloom.streaming.streams import StreamJob

Parser = argparse.ArgumentParser
Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    parser = Parser(prog="factorloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for configure_command in COMMANDS:
        command = subparsers.add_parser(
            configure_command.__name__.strip("_").replace("_", "-"),
            help=configure_command.__doc__,
            description=configure_command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        command.add_argument("--output", required=True, help="folder for the results")
        command.set_defaults(job=configure_command(command))
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.WARNING)
    spark = SparkSession.builder.appName(f"factorloom {args.command}").getOrCreate()
    tune_session(spark)
    try:
        summary_df = args.job(spark, args)
    except (SchemaError, TooFewMonths) as error:
        parser.exit(1, f"factorloom: {error}\n")
    if summary_df is not None:
        summary_df.show(100, truncate=False)


def _check(command: Parser) -> Job:
    """Profile a panel, and report duplicate keys and feature coverage."""
    _add_panel_options(command)

    def run(spark: SparkSession, args: Arguments) -> DataFrame:
        panel = _load_panel(spark, args)
        output_dir = args.output
        write_actions = [
            lambda: sinks.write_csv(
                panel.roles.restore(profiling.find_duplicate_keys(panel)),
                f"{output_dir}/repeated_keys",
            ),
            lambda: sinks.write_report(
                profiling.compute_feature_coverage(panel),
                f"{output_dir}/coverage",
                "feature",
                "eom_year",
            ),
        ]
        run_concurrently(spark, write_actions)
        return profiling.profile_splits(panel, DEFAULT_SPLITS)

    return run


def _prepare(command: Parser) -> Job:
    """Split a panel by date, fit preprocessing on the training rows and save the three sets."""
    _add_panel_options(command)
    _add_split_options(command, STUDY_SPLITS)
    command.add_argument(
        "--recipe", choices=RECIPES, default="log_first", help="order of the steps"
    )
    command.add_argument(
        "--skew-threshold",
        type=float,
        help="absolute skewness to log at, if not the recipe's",
    )
    command.add_argument(
        "--log-features", nargs="+", help="log exactly these features instead"
    )
    command.add_argument(
        "--one-hot",
        nargs="+",
        default=(),
        help="category columns to turn into indicators",
    )
    command.add_argument(
        "--quantiles", nargs=2, type=float, default=(0.01, 0.99), help="clipping bounds"
    )
    command.add_argument(
        "--leave-raw", nargs="+", default=(), help="predictors to keep untransformed"
    )
    command.add_argument(
        "--transform-only",
        nargs="+",
        help="keep all others untransformed; overrides --leave-raw",
    )
    command.add_argument(
        "--carry",
        nargs="+",
        default=(),
        help="further columns to keep in the saved sets",
    )

    def run(spark: SparkSession, args: Arguments) -> DataFrame:
        recipe = replace(RECIPES[args.recipe], quantiles=tuple(args.quantiles))
        if args.skew_threshold is not None:
            recipe = replace(recipe, skew_limit=args.skew_threshold)
        if args.log_features:
            recipe = replace(
                recipe, skew_limit=None, log_features=tuple(args.log_features)
            )
        panel = _load_panel(spark, args)
        split_dates = _split_dates_from_args(args)
        raw_predictors = prepared_splits.resolve_raw_predictors(
            panel, args.transform_only, args.leave_raw
        )
        splits_df = prepared_splits.prepare_splits(
            panel,
            args.output,
            recipe,
            split_dates,
            args.one_hot,
            raw_predictors,
            args.carry,
        )
        return splits_df.groupBy("split").count()

    return run


def _apply(command: Parser) -> Job:
    """Transform new rows with saved preprocessing, without refitting."""
    command.add_argument(
        "--saved",
        required=True,
        help="output folder of a command that saves its preprocessing",
    )
    command.add_argument(
        "--window", type=int, help="which window's, if it was saved for several"
    )
    command.add_argument("--panel", required=True, help="Parquet table of the new rows")

    def run(spark: SparkSession, args: Arguments) -> None:
        prepared_splits.apply_saved_transforms(
            read_parquet(spark, args.panel),
            args.saved,
            f"{args.output}/rows",
            args.window,
        )

    return run


def _calendar(command: Parser) -> Job:
    """List the months and trading dates that each walk-forward window trains and tests on."""
    command.add_argument(
        "--panel", required=True, help="Parquet table with a row per stock and month"
    )
    _add_role_options(command)
    _add_layout_options(command)

    def run(spark: SparkSession, args: Arguments) -> None:
        calendar_df = build_window_calendar(
            read_parquet(spark, args.panel),
            _roles_from_args(args),
            _layout_from_args(args),
        )
        sinks.write_report(calendar_df, f"{args.output}/calendar", "window_no", "eom")

    return run


def _classify(command: Parser) -> Job:
    """Estimate each stock's probability of beating its month's median return."""
    _add_panel_options(command)
    _add_split_options(command, STUDY_SPLITS)
    _add_option(command, "--alphas", holdout.MSE_ALPHAS, "penalties to try")

    def run(spark: SparkSession, args: Arguments) -> None:
        probabilities_df = outperformance.classify(
            _load_panel(spark, args),
            args.output,
            args.alphas,
            _split_dates_from_args(args),
        )
        sinks.write_parquet(probabilities_df, f"{args.output}/probabilities")

    return run


def _scorecard(command: Parser) -> Job:
    """Score the models of a forecast table, all on the same rows."""
    _add_forecast_options(command)
    command.add_argument(
        "--models",
        nargs="+",
        help="names without the pred_ prefix; all models if not given",
    )

    def run(spark: SparkSession, args: Arguments) -> DataFrame:
        scores_df = forecast_studies.compare_models(
            _load_forecasts(spark, args), args.models, _roles_from_args(args)
        )
        sinks.write_report(scores_df, f"{args.output}/scorecard", "list_pos")
        return scores_df

    return run


def _ensemble(command: Parser) -> Job:
    """Average and stack the models of a forecast table, and backtest both ensembles."""
    _add_forecast_options(command)
    return lambda spark, args: forecast_studies.combine_models(
        _load_forecasts(spark, args), args.output, _roles_from_args(args)
    )


def _costs(command: Parser) -> Job:
    """Apply trading costs to each model's portfolio, based on the stocks' bid-ask spreads."""
    _add_forecast_options(command)
    command.add_argument(
        "--panel", required=True, help="Parquet panel with the spreads"
    )
    _add_option(
        command,
        "--spread-column",
        forecast_studies.SPREAD_COLUMN,
        "the spread as a share of the price",
    )
    _add_option(
        command,
        "--default-spread",
        DEFAULT_SPREAD,
        "for a stock that has never had one",
    )

    def run(spark: SparkSession, args: Arguments) -> None:
        forecasts_df = _load_forecasts(spark, args)
        panel = Panel.of(read_parquet(spark, args.panel), _roles_from_args(args))
        forecast_studies.apply_trading_costs(
            forecasts_df, panel, args.output, args.spread_column, args.default_spread
        )

    return run


def _liquidity(command: Parser) -> Job:
    """Backtest each model at several fund sizes, capping trades at a share of each stock's volume."""
    _add_forecast_options(command)
    command.add_argument(
        "--panel", required=True, help="Parquet panel with the volumes"
    )
    _add_option(
        command,
        "--volume-column",
        forecast_studies.VOLUME_COLUMN,
        "traded value per month",
    )
    _add_option(
        command, "--fund-sizes", liquidity.FUND_SIZES, "in the units of the volume"
    )
    _add_option(
        command,
        "--participation",
        liquidity.PARTICIPATION_RATE,
        "largest share of a month's volume to trade",
    )

    def run(spark: SparkSession, args: Arguments) -> None:
        forecasts_df = _load_forecasts(spark, args)
        panel = Panel.of(read_parquet(spark, args.panel), _roles_from_args(args))
        liquidity_args = args.fund_sizes, args.participation, args.volume_column
        forecast_studies.apply_liquidity_limits(
            forecasts_df, panel, args.output, *liquidity_args
        )

    return run


def _attribute(command: Parser) -> Job:
    """Attribute each model's portfolio return to the market and to long-short factor themes."""
    _add_panel_options(command)
    command.add_argument(
        "--forecasts", required=True, help="Parquet table with a pred_ column per model"
    )
    command.add_argument(
        "--catalog",
        required=True,
        help="Parquet table of each feature and its theme, grp_idx",
    )
    _add_option(
        command,
        "--known-until",
        STUDY_SPLITS.train_end,
        "last day of the returns that decide a factor's sign",
    )

    def run(spark: SparkSession, args: Arguments) -> DataFrame:
        inputs = (
            _load_forecasts(spark, args),
            _load_panel(spark, args),
            read_parquet(spark, args.catalog),
        )
        return forecast_studies.attribute_returns(
            *inputs, args.output, args.known_until
        )

    return run


def _trees(command: Parser) -> Job:
    """Fit boosted trees, save them as a node table and score the out-of-sample rows. Rerun to resume."""
    defaults = tree_model.PENALISED_TREES
    _add_panel_options(command)
    _add_split_options(command, STUDY_SPLITS)
    _add_boosting_options(command, defaults)
    _add_option(command, "--max-depth", defaults.max_depths[0], "depth of the trees")
    _add_option(
        command,
        "--min-child-weight",
        defaults.min_child_weights[0],
        "least rows per leaf",
    )

    def run(spark: SparkSession, args: Arguments) -> None:
        settings = _boosting_from_args(
            args, defaults, [args.max_depth], [args.min_child_weight]
        )
        tree_model.train_tree_model(
            _load_panel(spark, args),
            args.output,
            settings,
            _split_dates_from_args(args),
        )

    return run


def _compress(command: Parser) -> Job:
    """Fit an autoencoder on the training years, and save it with every row's non-linear factors."""
    _add_panel_options(command)
    _add_split_options(command, STUDY_SPLITS)
    _add_option(command, "--factors", Training().n_factors, "factors per row")
    _add_option(
        command,
        "--hidden",
        Training().hidden,
        "hidden units of the encoder and of the decoder",
    )
    _add_option(command, "--passes", Training().passes, "passes over the training rows")

    def run(spark: SparkSession, args: Arguments) -> None:
        training_config = Training(args.factors, args.hidden, args.passes)
        compression.compress(
            _load_panel(spark, args),
            args.output,
            training_config,
            _split_dates_from_args(args),
        )

    return run


def _categories(command: Parser) -> Job:
    """Run walk-forward ridge forecasts on numeric and categorical features, and save each window's model."""
    _add_panel_options(command)
    _add_layout_options(command)
    _add_option(
        command,
        "--eval-start",
        Layout().eval_start,
        "first day of the evaluation period",
    )
    _add_option(
        command,
        "--columns",
        category_models.COUNTRY_AND_SECTOR,
        "category columns to encode",
    )
    _add_option(command, "--alphas", ModelSettings().alphas, "ridge penalties to try")
    command.add_argument(
        "--register",
        help="Parquet table of stocks, with the category columns that the panel lacks",
    )
    command.add_argument(
        "--live",
        action="store_true",
        help="save one model of the latest months instead",
    )

    def run(spark: SparkSession, args: Arguments) -> None:
        layout = replace(_layout_from_args(args), eval_start=args.eval_start)
        job_args = (
            _load_panel(spark, args),
            args.output,
            args.columns,
            _load_register(spark, args),
            layout,
            args.alphas,
        )
        if args.live:
            category_models.train_live_model(*job_args)
        else:
            sinks.write_parquet(
                category_models.forecast_with_categories(*job_args),
                f"{args.output}/forecasts",
            )

    return run


def _portfolio(command: Parser) -> Job:
    """Generate forecasts and long-short weights for new months with a saved model."""
    command.add_argument(
        "--model", required=True, help="output folder of the categories command"
    )
    command.add_argument(
        "--panel",
        required=True,
        help="Parquet table of the new rows, which need no target",
    )
    command.add_argument(
        "--register",
        help="Parquet table of stocks, with the category columns that the rows lack",
    )
    _add_role_options(command)

    def run(spark: SparkSession, args: Arguments) -> None:
        panel_df = read_parquet(spark, args.panel).withColumnsRenamed(
            {args.id_column: "id", args.date_column: "eom"}
        )
        category_models.build_live_portfolio(
            panel_df,
            args.model,
            f"{args.output}/portfolio",
            _load_register(spark, args),
        )

    return run


def _baseline(command: Parser) -> Job:
    """Compare a per-stock average, least squares and tuned ridge on saved splits."""
    command.add_argument(
        "--splits", required=True, help="output folder of the prepare command"
    )
    _add_role_options(command)
    _add_option(command, "--alphas", holdout.MSE_ALPHAS, "ridge penalties to try")
    return lambda spark, args: baseline.compare_baselines(
        spark, args.splits, args.output, args.alphas, _roles_from_args(args)
    )


def _expanding(command: Parser) -> Job:
    """Backtest a ridge model that is tuned once and refitted every year."""
    defaults = ExpandingSettings()
    _add_panel_options(command)
    _add_split_options(command, defaults.dates)
    _add_option(command, "--last-year", defaults.last_year, "last test year")
    _add_option(command, "--alphas", defaults.alphas, "ridge penalties to try")

    def run(spark: SparkSession, args: Arguments) -> DataFrame:
        settings = ExpandingSettings(
            _split_dates_from_args(args), args.last_year, tuple(args.alphas)
        )
        return run_expanding_backtest(_load_panel(spark, args), args.output, settings)

    return run


def _rolling(command: Parser) -> Job:
    """Run a walk-forward backtest: tune on early windows and evaluate on later ones. Rerun to resume."""
    defaults = ModelSettings()
    _add_panel_options(command)
    command.add_argument(
        "--study", choices=STUDIES, default="full", help="which models to run"
    )
    _add_option(
        command, "--tag", "run", "names this run's folder below the output folder"
    )
    _add_layout_options(command)
    _add_option(
        command,
        "--eval-start",
        Layout().eval_start,
        "first day of the evaluation period",
    )
    _add_option(
        command, "--clusters", defaults.n_clusters, "feature clusters per window"
    )
    command.add_argument(
        "--factor-method",
        choices=factors.FACTOR_METHODS,
        default=defaults.factor_method,
    )
    _add_option(command, "--alphas", defaults.alphas, "ridge penalties to try")
    _add_boosting_options(command, defaults.boosting)
    _add_option(
        command, "--max-depths", defaults.boosting.max_depths, "tree depths to try"
    )
    _add_option(
        command,
        "--min-child-weights",
        defaults.boosting.min_child_weights,
        "least rows per leaf to try",
    )
    _add_option(
        command,
        "--corr-limit",
        defaults.selector.corr_limit,
        "largest correlation among selected features",
    )
    _add_option(
        command,
        "--ic-min-rows",
        defaults.ic_min_rows,
        "least rows for a month's rank correlation",
    )
    _add_option(
        command,
        "--frequency-share",
        defaults.weighting.frequency_share,
        "share of frequency in feature weights",
    )
    _add_option(
        command,
        "--min-weight",
        defaults.weighting.min_weight,
        "smallest feature weight",
    )
    _add_option(
        command,
        "--sign-tolerance",
        defaults.weighting.sign_tolerance,
        "correlations within this have no sign",
    )

    def run(spark: SparkSession, args: Arguments) -> DataFrame:
        settings = ModelSettings(
            n_clusters=args.clusters,
            factor_method=args.factor_method,
            alphas=tuple(args.alphas),
            boosting=_boosting_from_args(
                args, defaults.boosting, args.max_depths, args.min_child_weights
            ),
            selector=Selector(args.corr_limit),
            ic_min_rows=args.ic_min_rows,
            weighting=FeatureWeighting(
                args.frequency_share, args.min_weight, args.sign_tolerance
            ),
        )
        layout = replace(_layout_from_args(args), eval_start=args.eval_start)
        run_dir = sweep.run_folder(args.output, args.study, args.tag)
        with WalkForward(_load_panel(spark, args), layout) as walk_forward:
            return backtest(args.study, Run(walk_forward, run_dir, settings)).summary

    return run


def _sweep(command: Parser) -> Job:
    """Run a walk-forward backtest for every row of a configuration table. Rerun to resume."""
    _add_panel_options(command)
    command.add_argument(
        "--configs", required=True, help="Parquet table with one row per run"
    )
    command.add_argument(
        "--study", choices=STUDIES, default="full", help="which models to run"
    )

    def run(spark: SparkSession, args: Arguments) -> DataFrame:
        return sweep.sweep(
            _load_panel(spark, args),
            read_parquet(spark, args.configs),
            args.output,
            args.study,
        )

    return run


def _stability(command: Parser) -> Job:
    """Select features in consecutive windows of saved splits and report selection stability."""
    defaults = StabilitySettings()
    command.add_argument(
        "--splits", required=True, help="output folder of the prepare command"
    )
    _add_role_options(command)
    command.add_argument(
        "--include-valid", action="store_true", help="append the validation set"
    )
    command.add_argument(
        "--selector-sample",
        type=int,
        help="select on a sample of this many rows per window",
    )
    _add_option(command, "--train-months", defaults.train_months, "months per window")
    _add_option(
        command,
        "--held-out-months",
        defaults.held_out_months,
        "months that must follow a window",
    )
    _add_option(command, "--step", defaults.step, "months between window starts")
    _add_option(command, "--min-rows", defaults.min_rows, "smaller windows are skipped")
    _add_option(
        command,
        "--ic-min-rows",
        defaults.ic_min_rows,
        "least rows for a month's rank correlation",
    )
    _add_option(
        command,
        "--corr-limit",
        defaults.selector.corr_limit,
        "largest correlation among selected features",
    )
    _add_option(
        command,
        "--min-frequency",
        defaults.robustness.min_frequency,
        "least frequency of a robust feature",
    )
    _add_option(
        command,
        "--min-sign-stability",
        defaults.robustness.min_sign_stability,
        "its least sign stability",
    )
    _add_option(
        command,
        "--min-selected",
        defaults.robustness.min_selected,
        "its least number of selections",
    )

    def run(spark: SparkSession, args: Arguments) -> DataFrame:
        settings = StabilitySettings(
            train_months=args.train_months,
            held_out_months=args.held_out_months,
            step=args.step,
            include_valid=args.include_valid,
            min_rows=args.min_rows,
            ic_min_rows=args.ic_min_rows,
            selector=Selector(args.corr_limit),
            selector_sample=args.selector_sample,
            robustness=Robustness(
                args.min_frequency, args.min_sign_stability, args.min_selected
            ),
        )
        return run_stability_study(
            spark, args.splits, args.output, settings, _roles_from_args(args)
        )

    return run


def _associate(command: Parser) -> Job:
    """Save the pairwise association matrix of a table's columns as CSV."""
    command.add_argument("--table", required=True, help="Parquet table")
    command.add_argument(
        "--exclude", nargs="+", default=(), help="columns to leave out"
    )
    command.add_argument(
        "--categorical", nargs="+", default=(), help="numeric columns that are labels"
    )
    command.add_argument(
        "--dates", nargs="+", default=(), help="text columns that are dates"
    )

    def run(spark: SparkSession, args: Arguments) -> None:
        df = read_parquet(spark, args.table).drop(*args.exclude)
        pairs_df = association.association_matrix(df, args.categorical, args.dates)
        path = f"{args.output}/association_matrix"
        sinks.write_wide_report(
            pairs_df, path, "column_a", "column_b", df.columns, "association"
        )

    return run


def _compound(command: Parser) -> Job:
    """Compute cumulative return curves from saved monthly return files."""
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--folder", help="folder of CSV files")
    source_group.add_argument("--table", help="Parquet table of file_id and csv_text")

    def run(spark: SparkSession, args: Arguments) -> None:
        files_df = (
            read_parquet(spark, args.table)
            if args.table
            else return_files.read_csv_folder(spark, args.folder)
        )
        saved_returns.compound_returns(files_df, args.output)

    return run


def _merge_feed(command: Parser) -> Job:
    """Merge a vendor feed into the stored panel, creating it on the first run."""
    command.add_argument(
        "--panel", required=True, help="Parquet panel that the stored one starts from"
    )
    command.add_argument("--feed", required=True, help="Parquet table of deliveries")
    command.add_argument(
        "--append", action="store_true", help="keep every version instead of the newest"
    )

    def run(spark: SparkSession, args: Arguments) -> None:
        write_feed = panel_store.append_feed if args.append else panel_store.merge_feed
        write_feed(
            Panel.of(read_parquet(spark, args.panel)),
            read_parquet(spark, args.feed),
            args.output,
        )

    return run


def _train(command: Parser) -> Job:
    """Fit and save the preprocessing and ridge model used by the scores stream."""
    _add_panel_options(command)
    _add_option(command, "--alphas", holdout.MSE_ALPHAS, "ridge penalties to try")
    return lambda spark, args: scoring.train_model(
        _load_panel(spark, args), args.output, alphas=args.alphas
    )


def _stream(command: Parser) -> Job:
    """Incrementally update a stored table from incoming Parquet files. Rerun to resume."""
    command.add_argument(
        "table",
        choices=("scores", "latest", "accuracy", "returns"),
        help="the table to maintain",
    )
    command.add_argument(
        "--source", required=True, help="folder in which deliveries or forecasts arrive"
    )
    command.add_argument(
        "--model", help="for scores: output folder of the train command"
    )
    command.add_argument(
        "--names",
        nargs="+",
        help="numeric feed columns or model names, if no file has arrived yet",
    )
    command.add_argument(
        "--files-per-batch", type=int, help="upper limit for one micro-batch"
    )
    command.add_argument(
        "--interval", help="keep running and look this often, such as '5 minutes'"
    )

    def run(spark: SparkSession, args: Arguments) -> None:
        job = StreamJob(args.source, args.output, args.files_per_batch, args.interval)
        if args.table == "scores":
            query = feed.score_deliveries(
                spark, job, args.model or command.error("scores needs --model")
            )
        elif args.table == "latest":
            query = feed.upsert_latest_versions(
                spark,
                job,
                args.names or get_value_columns(read_parquet(spark, args.source)),
            )
        else:
            start_query = (
                forecasts.track_accuracy
                if args.table == "accuracy"
                else forecasts.track_returns
            )
            query = start_query(
                spark,
                job,
                args.names or get_model_names(read_parquet(spark, args.source)),
            )
        query.awaitTermination()

    return run


# Each function adds its options to the given subparser and returns the job to run.
COMMANDS = (
    _check,
    _prepare,
    _apply,
    _calendar,
    _baseline,
    _classify,
    _trees,
    _compress,
    _expanding,
    _categories,
    _portfolio,
    _rolling,
    _sweep,
    _stability,
    _scorecard,
    _ensemble,
    _costs,
    _liquidity,
    _attribute,
    _associate,
    _compound,
    _merge_feed,
    _train,
    _stream,
)


def _add_option(command: Parser, flag: str, default: object, description: str) -> None:
    """Add an option whose type is inferred from its default. A tuple default accepts one or more values."""
    is_list = isinstance(default, tuple)
    value_type = type(default[0] if is_list else default)
    converter = date.fromisoformat if value_type is date else value_type
    command.add_argument(
        flag,
        type=converter,
        nargs="+" if is_list else None,
        default=default,
        help=description,
    )


def _add_role_options(command: Parser) -> None:
    _add_option(command, "--id-column", Roles().id, "identifies the stock")
    _add_option(command, "--date-column", Roles().date, "any day of the month")
    _add_option(command, "--target-column", Roles().target, "next month's return")


def _add_panel_options(command: Parser) -> None:
    command.add_argument(
        "--panel", required=True, help="Parquet table with a row per stock and month"
    )
    command.add_argument(
        "--features",
        nargs="+",
        help="use only these, instead of all other numeric columns",
    )
    command.add_argument(
        "--exclude", nargs="+", default=(), help="numeric columns that are not features"
    )
    _add_role_options(command)


def _add_forecast_options(command: Parser) -> None:
    command.add_argument(
        "--forecasts", required=True, help="Parquet table with a pred_ column per model"
    )
    _add_role_options(command)


def _add_layout_options(command: Parser) -> None:
    _add_option(
        command, "--train-months", Layout().train_months, "training months per window"
    )
    _add_option(
        command, "--test-months", Layout().test_months, "test months per window"
    )
    _add_option(command, "--step", Layout().step, "months between window starts")


def _add_boosting_options(command: Parser, defaults: Boosting) -> None:
    _add_option(command, "--trees", defaults.n_trees, "trees per model")
    _add_option(
        command, "--learning-rate", defaults.learning_rate, "shrinkage of each tree"
    )
    _add_option(
        command,
        "--leaf-penalty",
        defaults.leaf_penalty,
        "rows added to each leaf, which shrink its value",
    )
    _add_option(command, "--bins", defaults.n_bins, "bins per feature, at most 256")


def _add_split_options(command: Parser, defaults: SplitDates) -> None:
    date_options = {
        "start": "first training day",
        "train_end": "last training day",
        "valid_end": "last validation day",
        "end": "last test day",
    }
    for name, description in date_options.items():
        flag = "--" + name.replace("_", "-")
        command.add_argument(
            flag,
            type=date.fromisoformat,
            default=getattr(defaults, name),
            help=description,
        )


def _roles_from_args(args: Arguments) -> Roles:
    return Roles(args.id_column, args.date_column, args.target_column)


def _load_panel(spark: SparkSession, args: Arguments) -> Panel:
    panel = Panel.of(
        read_parquet(spark, args.panel), _roles_from_args(args), args.exclude
    )
    return panel.with_features(args.features or panel.features)


def _load_forecasts(spark: SparkSession, args: Arguments) -> DataFrame:
    roles = _roles_from_args(args)
    return roles.restore(
        with_month_ends(roles.adopt(read_parquet(spark, args.forecasts)))
    )


def _load_register(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return (
        read_parquet(spark, args.register).withColumnRenamed(args.id_column, "id")
        if args.register
        else None
    )


def _boosting_from_args(
    args: Arguments,
    defaults: Boosting,
    max_depths: Sequence[int],
    min_child_weights: Sequence[float],
) -> Boosting:
    return replace(
        defaults,
        n_trees=args.trees,
        learning_rate=args.learning_rate,
        max_depths=tuple(max_depths),
        min_child_weights=tuple(min_child_weights),
        leaf_penalty=args.leaf_penalty,
        n_bins=args.bins,
    )


def _layout_from_args(args: Arguments) -> Layout:
    return Layout(args.train_months, args.test_months, args.step)


def _split_dates_from_args(args: Arguments) -> SplitDates:
    return SplitDates(args.train_end, args.valid_end, args.start, args.end)
