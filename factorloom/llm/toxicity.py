"""Toxicity scoring with a k-nearest-neighbour classifier over labelled examples.

Each text is a TF-IDF vector of its words, weighted by ``(1 + ln count) * idf``. Toxicity usually comes
from a few words that the rest of the text would outweigh, so *markers*, the words associated with the
toxic label, are boosted. The examples' unit vectors are stored in a block-max index, on which every task
runs an exact search. Neighbour votes are weighted by cosine similarity divided by distance and converted
to probabilities with Platt scaling (Platt, 1999), fitted on the examples' leave-one-out votes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.llm.block_max import (
    WEIGHT_SCALE,
    PostingBlock,
    SparseVectors,
    find_nearest_neighbours,
)
from factorloom.llm.documents import (
    with_text_annotations,
    text_or_empty,
    iter_text_slices,
)
from factorloom.llm.order_minhash import OrderMinHash, with_sketches
from factorloom.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    build_struct_lists,
    lengths_to_offsets,
    hash_strings,
)
from factorloom.operators.matrices import Batches, map_batches, records

NEAR_DUPLICATE_MINHASH = OrderMinHash(minima=2, sketches=12)
BLOCK_EXAMPLES = 2048
QUERIES_PER_SEARCH = 600
MAX_POSTINGS = 50_000_000
MIN_DISTANCE = 0.05
VOTE_LEVELS = 1000
BLOCK_FIELDS = (
    "first long, size long, terms array<int>, maxima array<int>, bounds array<int>, examples array<smallint>, "
    "weights array<int>"
)
EVIDENCE_TYPE = "array<struct<doc_id: bigint, cosine: double, toxic: int>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. Labelled rows are sampled uniformly by hash if there are more than ``max_examples``.

    A marker is a word that is more than ``min_lift`` times as frequent in toxic examples as in clean ones,
    with a likelihood-ratio statistic of at least ``min_association``. Its weight is multiplied by
    ``marker_weight``. With many examples, the statistic alone would select common words; requiring a high
    lift allows a threshold low enough for rare words in low-resource languages.
    """

    max_examples: int = 30_000
    min_lift: float = 10.0
    min_association: float = 12.0
    marker_weight: float = 20.0
    neighbours: int = 40
    evidence: int = 3

    def is_marker(self, class_freqs: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
        """Flag marker words using lift and the log-likelihood ratio test (Dunning, 1993).

        ``class_freqs`` has one row of (clean, toxic) document frequencies per word, and ``class_sizes``
        holds the total number of examples in each class.
        """

        def log_likelihood(successes: np.ndarray, total: np.ndarray) -> np.ndarray:
            return sum(
                n * np.log(np.maximum(n, 1) / np.maximum(total, 1))
                for n in (successes, total - successes)
            )

        sizes = np.broadcast_to(class_sizes, class_freqs.shape).astype(float)
        per_class_ll = log_likelihood(class_freqs, sizes).sum(1)
        pooled_ll = log_likelihood(class_freqs.sum(1), sizes.sum(1))
        exceeds_min_lift = (
            class_freqs[:, 1] * sizes[:, 0]
            > self.min_lift * class_freqs[:, 0] * sizes[:, 1]
        )
        return exceeds_min_lift & (
            2 * (per_class_ll - pooled_ll) >= self.min_association
        )


@dataclass(frozen=True)
class WordCounts:
    """A sparse document-term count matrix in coordinate (COO) format.

    ``words`` holds the distinct words sorted by hash. Text ``rows[i]`` contains word ``numbers[i]``
    ``counts[i]`` times.
    """

    n_texts: int
    words: pa.Array
    hashes: np.ndarray
    rows: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordCounts:
        words = TokenizedTexts.of(pc.utf8_lower(texts), ALPHANUMERIC)
        encoded = words.flat.dictionary_encode()
        hashes = hash_strings(encoded.dictionary).view(np.int64)
        hashes, first_idx, word_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        pair_keys, counts = np.unique(
            words.rows() * len(hashes) + word_ids[encoded.indices.to_numpy()],
            return_counts=True,
        )
        return cls(
            len(texts),
            encoded.dictionary.take(first_idx),
            hashes,
            *np.divmod(pair_keys, len(hashes)),
            counts,
        )

    def terms(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return each entry's index in ``vocabulary`` (sorted word hashes), or -1 if it is out of vocabulary."""
        indices = vocabulary.searchsorted(self.hashes)
        in_vocabulary = vocabulary.searchsorted(self.hashes, "right") > indices
        return np.where(in_vocabulary, indices, -1).astype(np.int32)[self.numbers]

    def vectors(self, terms: np.ndarray, factors: np.ndarray) -> SparseVectors:
        """Build unit vectors, given a weight factor per entry. Out-of-vocabulary words only contribute to the norm."""
        weights = (1 + np.log(self.counts)) * factors
        weights = np.rint(
            WEIGHT_SCALE
            * weights
            / np.sqrt(np.bincount(self.rows, weights**2))[self.rows]
        ).astype(np.int32)
        in_vocabulary = terms >= 0
        offsets = self.rows[in_vocabulary].searchsorted(np.arange(self.n_texts + 1))
        return SparseVectors(offsets, terms[in_vocabulary], weights[in_vocabulary])


@dataclass(frozen=True)
class IdfWeights:
    """The broadcast ``vocabulary`` (sorted word hashes) and ``idf`` values. The last IDF is for out-of-vocabulary words."""

    vocabulary: Broadcast
    idf: Broadcast
    markers: np.ndarray
    marker_weight: float

    def terms(self, counts: WordCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's term id and whether it is a marker."""
        terms = counts.terms(self.vocabulary.value)
        return terms, np.isin(terms, self.markers, kind="table")

    def vectors(
        self, counts: WordCounts, terms: np.ndarray, is_marker: np.ndarray
    ) -> SparseVectors:
        return counts.vectors(
            terms, self.idf.value[terms] * np.where(is_marker, self.marker_weight, 1.0)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN toxicity classifier.

    ``doc_ids`` and ``toxic`` are aligned with the broadcast ``index``. ``curve`` holds the Platt scaling
    intercept and slope.
    """

    settings: ToxicitySettings
    weighting: IdfWeights
    index: Broadcast
    doc_ids: np.ndarray
    toxic: np.ndarray
    curve: np.ndarray | None = None

    def neighbours(
        self, vectors: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        blocks = list(map(PostingBlock._make, self.index.value))
        rows = np.arange(len(vectors.bounds) - 1)
        chunks = np.array_split(rows, len(rows) // QUERIES_PER_SEARCH + 1)
        return tuple(
            map(
                np.vstack,
                zip(
                    *(
                        find_nearest_neighbours(blocks, vectors.take(chunk), k)
                        for chunk in chunks
                    )
                ),
            )
        )

    def votes(self, neighbour_idx: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return each row's fraction of toxic neighbours, weighted by cosine / distance, or 0 if it has no neighbours."""
        weights = cosines / (1 - cosines + MIN_DISTANCE)
        return (weights * np.append(self.toxic, 0)[neighbour_idx]).sum(1) / np.where(
            weights.any(1), weights.sum(1), 1
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The vocabulary is every word in the examples, with document frequencies computed over all ``docs``.
    Out-of-vocabulary words get a document frequency of 1. Null labels and labels with no matching document
    are ignored. Examples are deduplicated by id, taking the maximum label and the lexicographically
    smallest text, and each group of near-duplicates counts once. If either class has no examples, the
    model scores every text with the smoothed toxic base rate.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    examples = _drop_near_duplicate_examples(
        cluster.checkpoint(_sample_examples(texts, labels, settings.max_examples))
    )
    word_hashes, class_freqs = _count_class_frequencies(examples)
    class_sizes = np.array(
        examples.agg(*(F.count_if(F.col("toxic") == label) for label in (0, 1))).first()
    )
    markers = np.flatnonzero(settings.is_marker(class_freqs, class_sizes))
    vocabulary = docs.sparkSession.sparkContext.broadcast(word_hashes)
    idf = docs.sparkSession.sparkContext.broadcast(
        _inverse_document_frequencies(texts, vocabulary)
    )
    model = _index(
        examples, IdfWeights(vocabulary, idf, markers, settings.marker_weight), settings
    )
    return replace(model, curve=_calibrate(model, examples, class_freqs, class_sizes))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``, else 0) and the supporting evidence.

    ``markers`` lists the text's marker words and ``neighbours`` its nearest examples. Cosine ties are broken
    by index order, which is determined by the examples' texts. Only ``text`` is read. A text that shares no
    words with any example, including null or empty text, is scored as if all its neighbours were clean.
    """
    settings = model.settings
    weighting = model.weighting

    def score_batch(texts: pa.Array) -> dict:
        counts = WordCounts.of(texts)
        terms, is_marker = weighting.terms(counts)
        neighbour_idx, cosines = model.neighbours(
            weighting.vectors(counts, terms, is_marker), settings.neighbours
        )
        is_evidence = (neighbour_idx >= 0) & (
            np.arange(settings.neighbours) < settings.evidence
        )
        marker_offsets = (
            counts.rows[is_marker]
            .searchsorted(np.arange(len(texts) + 1))
            .astype(np.int32)
        )
        return {
            "score": _sigmoid(
                model.curve[0] + model.curve[1] * model.votes(neighbour_idx, cosines)
            ),
            "markers": pa.ListArray.from_arrays(
                marker_offsets, counts.words.take(counts.numbers[is_marker])
            ),
            "neighbours": build_struct_lists(
                lengths_to_offsets(is_evidence.sum(1)),
                doc_id=model.doc_ids[neighbour_idx[is_evidence]],
                cosine=cosines[is_evidence],
                toxic=model.toxic[neighbour_idx[is_evidence]],
            ),
        }

    scored = with_text_annotations(
        docs,
        score_batch,
        f"score double, markers array<string>, neighbours {EVIDENCE_TYPE}",
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return sampled ``doc_id``, ``toxic`` and ``text`` rows. Ids are sampled first to avoid shuffling unused text."""
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("int")
    ).where(F.col("toxic").isin(0, 1))
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.drop("text").distinct(), "doc_id")
    )
    sample = cluster.broadcast_if_small(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    return (
        texts.join(sample, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share a MinHash bucket with an earlier example of the same class.

    Otherwise every word of a heavily duplicated toxic text would qualify as a marker, and votes from an
    example's own duplicates would make the calibration overconfident.
    """
    sketched = with_sketches(examples, NEAR_DUPLICATE_MINHASH)
    buckets = sketched.select("doc_id", "toxic", F.explode("buckets").alias("bucket"))
    first_per_bucket = buckets.groupBy("toxic", "bucket").agg(
        F.min("doc_id").alias("doc_id")
    )
    originals = (
        first_per_bucket.groupBy("doc_id")
        .count()
        .where(F.col("count") == NEAR_DUPLICATE_MINHASH.sketches)
    )
    return examples.join(cluster.broadcast_if_small(originals), "doc_id", "left_semi")


def _count_class_frequencies(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the examples' sorted word hashes and each word's (clean, toxic) document frequencies."""

    def count_partition(batches: Batches) -> Batches:
        for rows in iter_text_slices(batches):
            word_counts = WordCounts.of(rows["text"])
            word_class_keys = (
                2 * word_counts.numbers + rows["toxic"].to_numpy()[word_counts.rows]
            )
            clean, toxic = (
                np.bincount(word_class_keys, minlength=2 * len(word_counts.hashes))
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {"word": word_counts.hashes, "clean": clean, "toxic": toxic}
            )

    counts = map_batches(
        examples, count_partition, "word bigint, clean bigint, toxic bigint"
    )
    totals = counts.groupBy("word").sum("clean", "toxic")
    collected = cluster.collect_bounded(
        totals, "words in the examples", MAX_POSTINGS
    ).sort_by("word")
    word_hashes, *class_freqs = map(np.asarray, collected.columns)
    if np.sum(class_freqs) > MAX_POSTINGS:
        raise ValueError(
            f"The examples need more than {MAX_POSTINGS:,} postings; lower max_examples."
        )
    return word_hashes, np.column_stack(class_freqs).astype(np.int32)


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: Broadcast
) -> np.ndarray:
    """Return the smoothed IDF of each term, followed by the IDF for out-of-vocabulary words.

    Each task reports its document count under an extra sentinel term id.
    """
    n_terms = len(vocabulary.value)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_terms + 1, np.int64)
        for rows in iter_text_slices(batches):
            terms = WordCounts.of(rows["text"]).terms(vocabulary.value)
            np.add.at(counts, terms[terms >= 0], 1)
            counts[-1] += len(rows)
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        map_batches(texts.select("text"), count_partition, "term bigint, n bigint")
        .groupBy("term")
        .sum("n")
    )
    terms, sums = map(
        np.asarray, cluster.collect_bounded(totals, "terms", n_terms + 1).columns
    )
    counts = np.bincount(terms, sums, n_terms + 1)
    return 1 + np.log((1 + counts[-1]) / (1 + np.append(counts[:-1], 1)))


def _index(
    examples: DataFrame, weighting: IdfWeights, settings: ToxicitySettings
) -> ToxicityModel:
    """Build the block-max index, one block per task, and return an uncalibrated model.

    Examples are sorted by leading term and size to tighten the block upper bounds. A text's leading term
    is its most common marker or, if it has none, its most common word, which is a proxy for its language.
    """
    spark = examples.sparkSession

    def compute_sort_keys(texts: pa.Array) -> dict:
        counts = WordCounts.of(texts)
        lead_scores = np.zeros(len(texts))
        terms, is_marker = weighting.terms(counts)
        np.maximum.at(
            lead_scores, counts.rows, is_marker + 1 / weighting.idf.value[terms]
        )
        return {
            "lead": lead_scores,
            "size": np.bincount(counts.rows, minlength=len(texts)),
        }

    def vectorize(texts: pa.Array) -> dict:
        counts = WordCounts.of(texts)
        offsets, *entries = weighting.vectors(counts, *weighting.terms(counts))
        return {
            "entries": [
                vector.tobytes()
                for vector in np.split(np.column_stack(entries), offsets[1:-1])
            ]
        }

    sort_keys = with_text_annotations(
        examples, compute_sort_keys, "lead double, size bigint"
    ).withColumn("text", F.xxhash64("text"))
    collected = cluster.collect_bounded(
        sort_keys, "labelled examples", settings.max_examples
    )
    collected = collected.sort_by(
        [(name, "descending") for name in ("lead", "size", "text", "toxic")]
    )
    doc_ids = collected["doc_id"].to_numpy()
    toxic = collected["toxic"].to_numpy()
    example_ids = F.broadcast(
        cluster.create_literal_table(
            spark, enumerate(doc_ids), "example int, doc_id bigint"
        )
    )
    n_blocks = max(math.ceil(len(doc_ids) / BLOCK_EXAMPLES), 1)
    block_id = F.expr(f"int(example div {BLOCK_EXAMPLES})")
    vectors = with_text_annotations(
        examples.join(example_ids, "doc_id"), vectorize, "entries binary"
    )
    partitioned = vectors.select("example", "entries").repartitionById(
        n_blocks, block_id
    )
    # Safe to collect to the driver: the posting count was already checked against MAX_POSTINGS.
    blocks = records(
        map_batches(partitioned, _build_posting_block, BLOCK_FIELDS).toArrow()
    )
    index = spark.sparkContext.broadcast(
        [tuple(vars(block).values()) for block in blocks]
    )
    return ToxicityModel(settings, weighting, index, doc_ids, toxic)


def _build_posting_block(batches: Batches) -> Batches:
    if sorted_rows := sorted(
        row for batch in batches for row in zip(*batch.to_pydict().values())
    ):
        entries = [
            np.frombuffer(payload, np.int32).reshape(-1, 2)
            for _, payload in sorted_rows
        ]
        block = PostingBlock.of(
            sorted_rows[0][0],
            SparseVectors(
                lengths_to_offsets(list(map(len, entries))), *np.vstack(entries).T
            ),
        )
        yield pa.record_batch(
            {name: [value] for name, value in block._asdict().items()}
        )


def _calibrate(
    model: ToxicityModel,
    examples: DataFrame,
    class_freqs: np.ndarray,
    class_sizes: np.ndarray,
) -> np.ndarray:
    """Fit Platt scaling on leave-one-out votes, excluding each example from its own neighbours and marker statistics."""
    settings = model.settings
    k = model.settings.neighbours
    class_freqs_bc = examples.sparkSession.sparkContext.broadcast(
        class_freqs.astype(np.min_scalar_type(class_sizes.max()))
    )

    def compute_votes(texts: pa.Array, doc_ids: pa.Array, toxic: pa.Array) -> dict:
        counts = WordCounts.of(texts)
        (terms, _), one_hot_labels = (
            model.weighting.terms(counts),
            np.eye(2, dtype=np.int64)[toxic.to_numpy()[counts.rows]],
        )
        is_marker = settings.is_marker(
            class_freqs_bc.value[terms] - one_hot_labels, class_sizes - one_hot_labels
        )
        neighbour_idx, cosines = model.neighbours(
            model.weighting.vectors(counts, terms, is_marker), k + 1
        )
        is_self_match = (neighbour_idx >= 0) & (
            model.doc_ids[neighbour_idx] == doc_ids.to_numpy()[:, None]
        )
        exclude_self = partial(
            np.take_along_axis,
            indices=is_self_match.argsort(axis=1, kind="stable")[:, :k],
            axis=1,
        )
        return {
            "vote": np.round(
                model.votes(exclude_self(neighbour_idx), exclude_self(cosines))
                * VOTE_LEVELS
            )
            / VOTE_LEVELS
        }

    votes = with_text_annotations(
        examples, compute_votes, "vote double", also_reads=["doc_id", "toxic"]
    )
    vote_counts = cluster.collect_bounded(
        votes.groupBy("vote", "toxic").count(), "vote levels"
    )
    return _fit_platt_scaling(
        *map(
            np.asarray,
            vote_counts.sort_by(
                [("vote", "ascending"), ("toxic", "ascending")]
            ).columns,
        )
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_platt_scaling(
    votes: np.ndarray, toxic: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic intercept and slope to Platt's smoothed targets. Uninformative votes give an intercept-only model."""
    n_toxic = counts[toxic == 1].sum()
    n_clean = counts[toxic == 0].sum()
    intercept_only = np.array([np.log((n_toxic + 1) / (n_clean + 1)), 0.0])
    if not (n_toxic and n_clean and np.ptp(votes)):
        return intercept_only
    targets = np.where(toxic == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([np.ones(len(votes)), votes])
    # The logistic loss has curvature at most 1/4, so Newton steps that use this Hessian bound never overshoot.
    step_matrix = np.linalg.inv(features.T * counts @ features / 4) @ (
        features.T * counts
    )
    coefficients = intercept_only
    for _ in range(5_000):
        coefficients = coefficients + step_matrix @ (
            targets - _sigmoid(features @ coefficients)
        )
    return coefficients if coefficients[1] > 0 else intercept_only
