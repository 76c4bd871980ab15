"""Byte-level BPE encoding and decoding with a given vocabulary. Neither requires a shuffle.

Text is split into pre-tokens, and each distinct pre-token is encoded in one of two ways. Those already
in the vocabulary are looked up with a minimal perfect hash. The rest are merged from their bytes using
a linked list and a heap of adjacent pairs, which takes O(n log n) steps for a pre-token of n bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factorloom import cluster
from factorloom.llm.documents import with_text_annotations, make_arrow_udf
from factorloom.llm.perfect_hash import PerfectHash
from factorloom.llm.words import lengths_to_offsets, runs

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_REMEMBERED = 200_000
MAX_CACHED_PRETOKEN_BYTES = 32
IDS_PER_SLICE = 1 << 20


def read_vocabulary(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a byte-level BPE rank file with one base64-encoded token and its id per line."""
    lines = cluster.collect_bounded(spark.read.text(path), "vocabulary entries")[
        "value"
    ].to_pylist()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, filter(None, lines))
    }


def merge_byte_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode ``piece`` by merging the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

    Segments are indexed by start offset. ``ends`` points to the next segment, or is 0 for one merged into its left.
    """
    size, get_rank = len(piece), ranks.get
    ends = [*range(1, size + 1), 0]
    previous = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(piece[previous[start] : end])) is not None:
            heappush(heap, (rank, previous[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


@dataclass(frozen=True)
class BytePairEncoder:
    """Byte-level BPE encoder. Its fields are plain data so that they can be broadcast.

    ``tokens`` and ``ids`` are ordered by slot in the perfect hash ``table``. ``remembered`` is a
    bounded cache of merged pre-tokens and does not affect results.
    """

    ranks: Mapping[bytes, int]
    split_pattern: str
    table: dict
    tokens: pa.Array
    ids: np.ndarray
    remembered: dict[bytes, tuple[int, ...]] = field(default_factory=dict)

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> BytePairEncoder:
        if any(bytes([value]) not in ranks for value in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A byte-level vocabulary needs all 256 single bytes, and its own id for each token."
            )
        if regex.compile(split_pattern).groups:
            raise ValueError("The split pattern must not have capturing groups.")
        tokens = pa.array(ranks, pa.binary())
        table = PerfectHash.of(tokens)
        order = np.argsort(table.numbers(tokens))
        return cls(
            ranks,
            split_pattern,
            vars(table),
            tokens.take(order),
            np.fromiter(ranks.values(), np.int32)[order],
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text. Texts must not be null."""
        pretokenize = regex.compile(self.split_pattern).findall
        pieces = [
            pa.array(pretokenize(text), pa.string()) for text in texts.to_pylist()
        ]
        dict_encoded = (
            pa.chunked_array(pieces, pa.string())
            .combine_chunks()
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids = self._resolve(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(list(map(len, pieces)))), ids.values
        )

    def _resolve(self, pieces: pa.Array) -> pa.Array:
        slots = PerfectHash(**self.table).numbers(pieces)
        is_token = pc.equal(self.tokens.take(slots), pieces).to_numpy(
            zero_copy_only=False
        )
        hits = np.flatnonzero(is_token)
        misses = np.flatnonzero(~is_token)
        hit_ids = pa.ListArray.from_arrays(
            np.arange(len(hits) + 1, dtype=np.int32), self.ids[slots[hits]]
        )
        merged_ids = pa.array(
            map(self._merged, pieces.take(misses).to_numpy(zero_copy_only=False)),
            hit_ids.type,
        )
        return pa.concat_arrays([hit_ids, merged_ids]).take(
            np.argsort(np.append(hits, misses))
        )

    def _merged(self, piece: bytes) -> tuple[int, ...]:
        ids = self.remembered.get(piece)
        if ids is None:
            ids = tuple(merge_byte_pairs(piece, self.ranks))
            if len(self.remembered) >= MAX_REMEMBERED:
                self.remembered.clear()
            if len(piece) <= MAX_CACHED_PRETOKEN_BYTES:
                self.remembered[piece] = ids
        return ids


def encode_texts(
    docs: DataFrame, vocabulary: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column. Each match of ``split_pattern`` is encoded independently, with no length limit.

    Special tokens are not recognised and are encoded as ordinary text. Null or empty text gives an empty list.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        vars(BytePairEncoder.of(vocabulary, split_pattern))
    )
    return with_text_annotations(
        docs,
        lambda texts: {"token_ids": BytePairEncoder(**encoder_bc.value).encode(texts)},
        "token_ids array<int>",
    )


def decode_tokens(
    rows: DataFrame, vocabulary: Mapping[bytes, int], ids: str = "token_ids"
) -> DataFrame:
    """Decode the ``ids`` column into a binary ``decoded`` column. A partial token list may not be valid UTF-8.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    lookup = pa.array(vocabulary.values(), pa.int64()), pa.array(
        vocabulary, pa.binary()
    )
    lookup_bc = rows.sparkSession.sparkContext.broadcast(lookup)

    def decode_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        vocab_ids, vocab_tokens = lookup_bc.value
        for id_lists in batches:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for chunk in map(slice, *runs(np.cumsum(lengths) // IDS_PER_SLICE)):
                tokens = vocab_tokens.take(
                    pc.index_in(id_lists[chunk].flatten().cast(pa.int64()), vocab_ids)
                )
                offsets = lengths_to_offsets(lengths[chunk]).astype(np.int32)
                decoded = pc.binary_join(
                    pa.ListArray.from_arrays(
                        offsets, tokens, mask=id_lists[chunk].is_null()
                    ),
                    b"",
                )
                yield pa.StructArray.from_arrays([decoded], ["decoded"])

    return rows.withColumn(
        "decoded",
        make_arrow_udf(decode_batches, StructType.fromDDL("decoded binary"))(ids)[
            "decoded"
        ],
    )
