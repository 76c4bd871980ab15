"""A small autoencoder, initialised from PCA and trained to reduce the reconstruction error further.

The encoder and decoder are each a linear map plus one hidden tanh layer. They are fitted with full-batch
L-BFGS (Liu and Nocedal, 1989): each step is one Spark job, in which tasks return the loss and its
gradient for their block of rows. Rows are assigned to blocks by content hash and block sums are added
as integers, so the model is independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.cluster import wrap_short_task
from factorloom.operators import matrices
from factorloom.operators.linear import apply_affine
from factorloom.operators.merging import tree_reduce_by_key
from factorloom.operators.moments import Moments

ROWS_PER_BLOCK = 100_000
MIN_BLOCKS = 8
CHUNK_ROWS = 1024
# Training inputs are rounded to multiples of 1 / scale to mask floating-point noise from preprocessing.
INPUT_QUANTIZATION_SCALE = 2**10
# Fixed-point scale used to sum the mean loss and its gradient.
SUM_QUANTIZATION_SCALE = 2**36
LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class Training:
    """Training settings. ``passes`` limits the jobs over the training rows; ``seed`` initialises the hidden weights."""

    n_factors: int = 10
    hidden: int = 32
    passes: int = 80
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.n_factors, self.hidden, self.passes) < 1:
            raise ValueError(
                f"An autoencoder needs factors, hidden units and passes: {self}."
            )


class Layer(NamedTuple):
    """The map ``x @ linear + tanh(x @ inner + shift) @ outer + offset``."""

    linear: np.ndarray
    inner: np.ndarray
    shift: np.ndarray
    outer: np.ndarray
    offset: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Apply the layer. Identical rows give identical results regardless of their position in ``x``."""
        activations = np.tanh(apply_affine(self.shift, self.inner.T, x))
        return apply_affine(
            self.offset,
            np.vstack([self.linear, self.outer]).T,
            np.hstack([x, activations]),
        )

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.tanh(x @ self.inner + self.shift)
        return x @ self.linear + activations @ self.outer + self.offset, activations

    def backward(
        self, x: np.ndarray, activations: np.ndarray, grad_output: np.ndarray
    ) -> tuple[Layer, np.ndarray]:
        """Backpropagate ``grad_output``, returning the gradients of the weights and of the hidden pre-activations."""
        grad_hidden = grad_output @ self.outer.T * (1 - activations * activations)
        return (
            Layer(
                x.T @ grad_output,
                x.T @ grad_hidden,
                grad_hidden.sum(0),
                activations.T @ grad_output,
                grad_output.sum(0),
            ),
            grad_hidden,
        )


class Autoencoder(NamedTuple):
    encoder: Layer
    decoder: Layer

    @classmethod
    def of_components(cls, moments: Moments, training: Training) -> Autoencoder:
        """Initialise a model that projects onto the leading principal components. Factors beyond the feature count stay 0."""
        variances, components = np.linalg.eigh(moments.scatter / moments.n)
        components = components[:, ::-1] @ np.eye(len(components), training.n_factors)
        components *= np.sign(
            components[
                np.abs(components).round(6).argmax(axis=0),
                np.arange(training.n_factors),
            ]
        )
        scale = np.sqrt(np.maximum(variances[::-1] @ np.eye(*components.shape), 1.0))
        rng = np.random.default_rng(training.seed)

        def init_layer(linear: np.ndarray, offset: np.ndarray) -> Layer:
            inner = rng.normal(size=(len(linear), training.hidden)) / math.sqrt(
                len(linear)
            )
            outer = np.zeros((training.hidden, len(offset)))
            return Layer(linear, inner, rng.normal(size=training.hidden), outer, offset)

        return cls(
            init_layer(components / scale, -moments.mean @ components / scale),
            init_layer((components * scale).T, moments.mean),
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([weights.ravel() for layer in self for weights in layer])

    def with_weights(self, flat_weights: np.ndarray) -> Autoencoder:
        parts = iter(
            np.split(
                flat_weights,
                np.cumsum([weights.size for layer in self for weights in layer]),
            )
        )
        return Autoencoder(
            *(
                Layer(*(next(parts).reshape(weights.shape) for weights in layer))
                for layer in self
            )
        )

    def error_and_gradient(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the sum of squared errors, with rows weighted by ``counts``, followed by its flattened gradient."""
        factors, encoder_activations = self.encoder.forward(x)
        reconstructed, decoder_activations = self.decoder.forward(factors)
        grad_output = 2 * counts[:, None] * (reconstructed - x)
        grad_decoder, grad_hidden = self.decoder.backward(
            factors, decoder_activations, grad_output
        )
        grad_factors = (
            grad_output @ self.decoder.linear.T + grad_hidden @ self.decoder.inner.T
        )
        grad_encoder, _ = self.encoder.backward(x, encoder_activations, grad_factors)
        return np.append(
            (grad_output * (reconstructed - x)).sum(dtype=float) / 2,
            Autoencoder(grad_encoder, grad_decoder).flat(),
        )


def fit(
    rows: DataFrame, moments: Moments, training: Training = Training()
) -> Autoencoder:
    """Minimise the mean squared error on vectors ``x``, which are standardised, complete and described by ``moments``."""
    initial_model = Autoencoder.of_components(moments, training)
    n_blocks = max(math.ceil(moments.n / ROWS_PER_BLOCK), MIN_BLOCKS)
    blocks = _build_training_blocks(rows, n_blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        task = wrap_short_task(
            rows.sparkSession,
            partial(
                _compute_block_gradients,
                initial_model.with_weights(np.float32(weights)),
                moments.n,
            ),
        )
        sums = (
            tree_reduce_by_key(blocks.mapPartitions(task), {0: n_blocks}, add)[0]
            / SUM_QUANTIZATION_SCALE
        )
        return sums[0], sums[1:]

    try:
        return initial_model.with_weights(
            minimise_lbfgs(
                evaluate,
                np.round(initial_model.flat() * 2**16) / 2**16,
                training.passes,
            )
        )
    finally:
        blocks.unpersist()


def encode(rows: DataFrame, model: Autoencoder) -> DataFrame:
    """Replace ``x`` with its latent ``factors``, its reconstruction ``rebuilt`` and the reconstruction error ``mse``."""
    n_features, n_factors = model.encoder.linear.shape

    def encode_batch(_: tuple, x: np.ndarray) -> np.ndarray:
        factors = model.encoder.apply(x)
        reconstructed = model.decoder.apply(factors)
        return np.column_stack(
            [factors, reconstructed, ((x - reconstructed) ** 2).mean(axis=1)]
        )

    output_columns = {
        "factors": F.slice("x", 1, n_factors),
        "rebuilt": F.slice("x", n_factors + 1, n_features),
    }
    return (
        matrices.map_vectors(rows, (), encode_batch)
        .withColumns(output_columns | {"mse": F.element_at("x", -1)})
        .drop("x")
    )


def minimise_lbfgs(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_evals: int,
) -> np.ndarray:
    """Run L-BFGS for at most ``max_evals`` loss and gradient evaluations, backtracking if the loss does not decrease."""
    (loss, gradient), history, step_size = (
        evaluate(point),
        deque(maxlen=LBFGS_HISTORY_SIZE),
        1.0,
    )
    for _ in range(max_evals - 1):
        step = step_size * _lbfgs_direction(gradient, history)
        if -gradient @ step < 1 / SUM_QUANTIZATION_SCALE:
            break
        new_loss, new_gradient = evaluate(point + step)
        if new_loss < loss:
            if step @ (new_gradient - gradient) > 0:
                history.append((step, new_gradient - gradient))
            point = point + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
        else:
            step_size /= 4
    return point


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction by two-loop recursion over past steps and their gradient differences."""
    if not history:
        return -gradient / max(10 * np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _build_training_blocks(rows: DataFrame, n_blocks: int) -> RDD:
    """Return each block's ID, distinct quantized rows and their counts. Rows are deduplicated before the shuffle."""

    def pack_block(block: pa.Table) -> pa.Table:
        x = matrices.to_matrix(block["x"])
        order = np.lexsort(x.T)
        packed = {
            "x": [x[order].tobytes()],
            "copies": [block["count"].to_numpy()[order].astype(np.float32).tobytes()],
        }
        return matrices.keyed_table(block.select(["block"]), **packed)

    def pack_partition(batches: matrices.Batches) -> matrices.Batches:
        for chunks in matrices.iter_sorted_groups(batches, ["block"]):
            yield from pack_block(pa.concat_tables(chunks)).to_batches()

    quantized = F.transform(
        "x",
        lambda value: (
            F.rint(value * INPUT_QUANTIZATION_SCALE) / INPUT_QUANTIZATION_SCALE + 0.0
        ).cast("float"),
    )
    distinct_df = (
        rows.groupBy(quantized.alias("x"))
        .count()
        .withColumn("block", F.pmod(F.hash("x"), F.lit(n_blocks)))
    )
    partitioned_df = distinct_df.repartitionById(n_blocks, "block")
    return matrices.map_batches(
        partitioned_df, pack_partition, "block int, x binary, copies binary"
    ).rdd.map(tuple)


def _compute_block_gradients(
    model: Autoencoder, n_rows: float, blocks: Iterable[tuple]
) -> Iterator[tuple]:
    for block_id, packed_x, packed_counts in blocks:
        counts = np.frombuffer(packed_counts, np.float32)
        x = np.frombuffer(packed_x, np.float32).reshape(len(counts), -1)
        chunks = (
            slice(start, start + CHUNK_ROWS) for start in range(0, len(x), CHUNK_ROWS)
        )
        sums = sum(
            model.error_and_gradient(x[chunk], counts[chunk]) for chunk in chunks
        )
        # Clip so that a diverging trial step yields a large loss instead of overflowing int64.
        limit = 2**62 * counts.sum(dtype=float) / n_rows
        yield (0, block_id), np.nan_to_num(
            sums * (SUM_QUANTIZATION_SCALE / n_rows), nan=limit
        ).clip(-limit, limit).astype(np.int64)
