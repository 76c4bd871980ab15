"""Supervised feature selection per window: drop redundant features, then unimportant ones.

The first stage follows the relevance and redundancy idea of Peng, Long and Ding (2005), the second
uses the importance of the survivors in a small boosted ensemble.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.cluster import checkpoint
from factorloom.operators import boosting, linear, matrices
from factorloom.operators.boosting import Boosting
from factorloom.operators.matrices import LazyVectors
from factorloom.operators.moments import Moments
from factorloom.operators.quantiles import compute_cut_matrices

N_BINS = 10
MUTUAL_INFO_TOLERANCE = 1e-12
# A correlation beyond this many standard errors is treated as certainly real.
STRONG_SIGNAL_THRESHOLD = 5.0


@dataclass(frozen=True)
class Selector:
    """No two chosen features correlate above ``corr_limit``, and they hold ``importance_share`` of the gain."""

    corr_limit: float = 0.9
    importance_share: float = 0.8
    trees: Boosting = Boosting(
        n_trees=30, learning_rate=0.1, max_depths=(3,), min_child_weights=(20.0,)
    )


def build_decile_crosstab(
    rows: DataFrame | LazyVectors, by: Sequence[str]
) -> DataFrame:
    """Per key and feature (``pos``): the ``n`` rows whose average ranks lie in its decile ``a`` and the target's ``b``.

    No row is ranked or shuffled. All values between two exact decile points share a decile, and so do
    those equal to one. Rows are counted by these ranges, and the counts give each range its mean rank.
    """
    values = matrices.append_target(rows)
    n_ranges = 2 * N_BINS - 1
    ranks = [
        f"least(({k} * n_values + {N_BINS - 1}) div {N_BINS}, n_values - 1)"
        for k in range(1, N_BINS)
    ]
    cuts = rows.sparkSession.sparkContext.broadcast(
        compute_cut_matrices(values, by, ranks)
    )

    def count(groups: matrices.Groups) -> matrices.Batches:
        for key, others, x in groups:
            keys, lines = others.select(list(by)), zip(
                cuts.value[key][:, :, None], np.ascontiguousarray(x.T)
            )
            *features, target = (
                (column > line).sum(0) + (column >= line).sum(0)
                for line, column in lines
            )
            counts = np.array(
                [
                    np.bincount(own * n_ranges + target, minlength=n_ranges**2)
                    for own in features
                ]
            )
            pos, a, b = counts.reshape(-1, n_ranges, n_ranges).nonzero()
            yield from matrices.keyed_table(
                keys, pos=pos.astype(np.int32), a=a, b=b, n=counts[counts > 0]
            ).to_batches()

    def decile(side: str) -> Column:
        feature = Window.partitionBy(*by, "pos")
        below = F.coalesce(
            F.sum("n").over(
                feature.orderBy(side).rangeBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        )
        twice_rank_from_0 = below + F.sum("n").over(feature.orderBy(side)) - 1
        return F.floor(N_BINS * twice_rank_from_0 / (2 * F.sum("n").over(feature)))

    def totals(cells: DataFrame) -> DataFrame:
        return cells.groupBy(*by, "pos", "a", "b").agg(F.sum("n").alias("n"))

    counted = LazyVectors.of(values, by).map(
        count, matrices.keyed_schema(rows, by, "pos int, a long, b long, n long")
    )
    return totals(totals(counted).withColumns({"a": decile("a"), "b": decile("b")}))


def mutual_information(rows: DataFrame | LazyVectors, by: Sequence[str]) -> DataFrame:
    """``mutual_info``, in nats, of each feature's deciles and the target's, over a key's rows of all months."""
    cells = build_decile_crosstab(rows, by).withColumn("n", F.col("n").cast("double"))

    def margin(*deciles: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*by, "pos", *deciles))

    n, total = F.col("n"), F.col("total")
    terms = cells.withColumn("total", margin()).withColumn(
        "term", n / total * F.log(n * total / (margin("a") * margin("b")))
    )
    return terms.groupBy(*by, "pos").agg(
        F.greatest(F.sum("term"), F.lit(0.0)).alias("mutual_info")
    )


def filter_redundant_features(
    moments: DataFrame,
    information: DataFrame,
    by: Sequence[str],
    corr_limit: float,
    protect_signal: bool = False,
) -> DataFrame:
    """Visit features by falling mutual information and keep those unlike every feature kept so far.

    ``moments`` are regression moments. Returns per key and ``pos``: ``mutual_info``, ``target_corr``,
    ``is_kept`` and ``dropped_for``, the position of the first kept look-alike. Constant features are
    never kept. With ``protect_signal``, the feature that correlates most with the target is visited
    first and marked ``is_protected``, if that correlation is clearly not chance. A key whose values are
    too large to correlate keeps nothing, and says so in ``error_text``.
    """

    def visit(row: Any) -> Iterator[tuple]:
        fitted = Moments.load(row)
        if not np.isfinite(fitted.scatter).all():
            failed = (
                0.0,
                False,
                None,
                False,
                "The values are too large: their squares overflow.",
            )
            yield from (
                (int(fitted.n), pos, value, *failed)
                for pos, value in enumerate(row.mutual_info)
            )
            return
        correlation = fitted.correlation()
        target_corr = correlation[-1, :-1]
        priority = np.array(row.mutual_info)
        strongest = np.argmax(np.abs(target_corr).round(12))
        is_protected = protect_signal and abs(
            target_corr[strongest]
        ) > STRONG_SIGNAL_THRESHOLD / np.sqrt(fitted.n)
        if is_protected:
            priority[strongest] = np.inf
        kept: list[int] = []
        for _ in range(len(priority)):
            pos = int(np.argmax(priority >= priority.max() - MUTUAL_INFO_TOLERANCE))
            priority[pos] = -np.inf
            twin = next(
                (other for other in kept if abs(correlation[pos, other]) > corr_limit),
                None,
            )
            if twin is None and fitted.scatter[pos, pos] > 0:
                kept.append(pos)
            verdict = pos in kept, twin, is_protected and pos == strongest, None
            yield int(fitted.n), pos, row.mutual_info[pos], target_corr[pos], *verdict

    in_order = F.sort_array(F.collect_list(F.struct("pos", "mutual_info")))[
        "mutual_info"
    ]
    summaries = moments.join(
        information.groupBy(*by).agg(in_order.alias("mutual_info")), list(by)
    )
    measures = "n_rows long, pos int, mutual_info double, target_corr double"
    verdicts = (
        "is_kept boolean, dropped_for int, is_protected boolean, error_text string"
    )
    return matrices.solve_per_key(summaries, by, visit, f"{measures}, {verdicts}")


@dataclass(frozen=True)
class Shortlist:
    """The first stage of a selection, and the tree fit that its second stage needs."""

    selector: Selector
    filtered: DataFrame
    fit: boosting.FitSpec

    @classmethod
    def of(
        cls,
        rows: DataFrame | LazyVectors,
        moments: DataFrame,
        information: DataFrame,
        by: Sequence[str],
        selector: Selector,
    ) -> Shortlist:
        """Takes the regression moments and :func:`mutual_information` of ``rows``, which selectors can share."""
        filtered = checkpoint(
            filter_redundant_features(
                moments, information, by, selector.corr_limit, protect_signal=True
            )
        )
        survivors = linear.build_linear_map(
            build_selection_forms(filtered, by, "is_kept"), by, ["factor_no"]
        )
        return cls(
            selector, filtered, boosting.FitSpec(rows, by, selector.trees, survivors)
        )


def select_features(
    shortlists: Sequence[Shortlist], trees_dir: str | None = None
) -> list[DataFrame]:
    """For each shortlist: ``target_corr``, ``is_selected`` and ``error_text`` per key and feature (``pos``).

    A selection may be empty, as it always is after an error. All shortlists share their tree jobs.
    """
    return list(
        map(
            _select_by_importance,
            shortlists,
            boosting.fit_all([own.fit for own in shortlists], trees_dir),
        )
    )


def select_by_moments(
    moments: DataFrame, by: Sequence[str], choose: Callable[[Any], Iterable[int]]
) -> DataFrame:
    """A selection by your own rule, which gets a key's row of regression moments and returns positions.

    A numerical failure for one key becomes its ``error_text``, and the same pass goes on with the others.
    """

    def attempt(row: Any) -> list[tuple]:
        try:
            return [(int(pos), True, None) for pos in choose(row)]
        except (ArithmeticError, ValueError) as error:
            return [(None, False, f"{type(error).__name__}: {error}")]

    return matrices.solve_per_key(
        moments, by, attempt, "pos int, is_selected boolean, error_text string"
    )


def _select_by_importance(shortlist: Shortlist, trees: DataFrame) -> DataFrame:
    selector = shortlist.selector
    filtered = shortlist.filtered
    by = shortlist.fit.by
    importance = (
        boosting.compute_feature_importances(trees, by)
        .groupBy(*by, F.col("pos").alias("survivor_no"))
        .agg(F.avg("importance").alias("importance"))
    )

    window = Window.partitionBy(*by)
    survivor_no = F.when(
        F.col("is_kept"), F.count_if("is_kept").over(window.orderBy("pos")) - 1
    )
    share_before = F.sum("importance").over(
        window.orderBy(F.desc("importance"), "pos")
    ) - F.col("importance")
    matters = (F.col("importance") > 0) & (share_before < selector.importance_share)
    return (
        filtered.withColumn("survivor_no", survivor_no)
        .join(importance, [*by, "survivor_no"], "left")
        .fillna(0.0, ["importance"])
        .select(
            *by,
            "pos",
            "target_corr",
            (F.col("is_protected") | matters).alias("is_selected"),
            "error_text",
        )
    )


def build_selection_forms(
    features: DataFrame,
    by: Sequence[str],
    keep: str | Column,
    scale: Column | None = None,
) -> DataFrame:
    """Linear forms that pick out, times ``scale``, the features to ``keep`` from a row per key and ``pos``."""
    scale = F.lit(1.0) if scale is None else scale
    coef = F.transform(
        F.sequence(F.lit(0), "last_pos"),
        lambda i: F.when(i == F.col("pos"), scale).otherwise(0.0),
    )
    return (
        features.withColumn("last_pos", F.max("pos").over(Window.partitionBy(*by)))
        .where(keep)
        .select(
            *by,
            F.col("pos").alias("factor_no"),
            F.lit(0.0).alias("intercept"),
            coef.alias("coef"),
        )
    )
