"""Vectorized tokenization of text batches into flat arrays, so tasks avoid per-token Python loops."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BYTES = [bytes([value]) for value in range(256)]

# Tokenizer lookup tables that map each byte to a class. A token is a run of bytes of the same nonzero class.
NON_WHITESPACE = np.array([not byte.isspace() for byte in _BYTES], np.uint8)
ALPHANUMERIC = np.array(
    [byte.isalnum() or not byte.isascii() for byte in _BYTES], np.uint8
)
ALPHANUMERIC_OR_PUNCTUATION = NON_WHITESPACE + ALPHANUMERIC
LETTERS_OR_NON_ASCII = np.array(
    [byte.isalpha() or not byte.isascii() for byte in _BYTES], np.uint8
)

# 2**64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses every input bit across the output."""
    values = (values ^ (values >> 32)) * HASH_MULTIPLIER
    return values ^ (values >> 29)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window of ``window_size`` consecutive ``hashes``."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].astype(np.uint64)
    for shift in range(1, window_size):
        combined *= HASH_MULTIPLIER
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run over which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build one list of structs per row by splitting the flat ``fields`` at ``offsets``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch in which the tokens of text ``i`` are ``flat[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` are each token's byte offsets into the data returned by :func:`to_utf8_bytes`.
    """

    texts: pa.Array
    flat: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, class_table: np.ndarray = NON_WHITESPACE
    ) -> TokenizedTexts:
        data, text_offsets = to_utf8_bytes(texts)
        byte_classes = np.frombuffer(
            data.tobytes().translate(class_table.tobytes()), np.uint8
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[token_indices]
        ends = boundaries[token_indices + 1]
        tokens = from_utf8_bytes(data, boundaries).take(token_indices)
        return cls(texts, tokens, np.searchsorted(starts, text_offsets), starts, ends)

    def __len__(self) -> int:
        return len(self.flat)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer ``values`` within each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def hashes(self) -> np.ndarray:
        encoded = self.flat.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` tokens that lies within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts() - window_size + 1, 0)
        )

    def phrases(self, first_tokens: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the tokens of each range with single spaces."""
        token_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths),
            self.flat.take(concat_ranges(first_tokens, lengths)),
        )
        return pc.binary_join(token_lists, " ")

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token index of each maximal run within a text where ``mask`` is true."""
        run_starts, run_ends = runs(mask, self.rows())
        return run_starts[mask[run_starts]], run_ends[mask[run_starts]] - 1

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's :meth:`stretches` as ``start`` and exclusive ``end`` offsets in code points."""
        first_tokens, last_tokens = self.stretches(mask)
        data, text_offsets = to_utf8_bytes(self.texts)
        continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
        list_offsets = np.searchsorted(first_tokens, self.bounds)
        byte_offsets = np.array(
            [
                np.repeat(text_offsets[:-1], np.diff(list_offsets)),
                self.starts[first_tokens],
                self.ends[last_tokens],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return build_struct_lists(
            list_offsets, start=start - text_start, end=end - text_start
        )
