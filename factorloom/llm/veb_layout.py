"""An aligned Merkle subtree stored in van Emde Boas layout (Prokop, 1999).

The unit of storage is a *sibling group*: up to eight nodes that hash to one parent. A block is split
at half its height, and the top subtree is stored first, followed by each bottom subtree, all laid out
recursively. A leaf-to-root path therefore touches few cache lines or pages, whatever their size,
and a group's offset can be computed without pointers.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa

ARITY = 8
DIGEST_BYTES = 32


def count_sibling_groups(height: int) -> int:
    return (ARITY**height - 1) // (ARITY - 1)


def tree_height(n_leaves: int) -> int:
    """Return the number of hashing levels needed to reduce ``n_leaves`` to a single root."""
    return 0 if n_leaves <= 1 else 1 + tree_height(-(-n_leaves // ARITY))


def veb_offset(height: int, depth: int, group_indices: np.ndarray) -> np.ndarray:
    """Return the storage offsets of sibling groups in a block of the given ``height``.

    ``group_indices`` count from the left at ``depth``, where depth 0 is the top of the block.
    """
    if height == 1:
        return np.zeros_like(group_indices)
    top_height = height // 2
    if depth < top_height:
        return veb_offset(top_height, depth, group_indices)
    subtree, local_indices = np.divmod(group_indices, ARITY ** (depth - top_height))
    return (
        count_sibling_groups(top_height)
        + subtree * count_sibling_groups(height - top_height)
        + veb_offset(height - top_height, depth - top_height, local_indices)
    )


@dataclass(frozen=True)
class MerkleBlock:
    """All non-root nodes of a subtree with ``n_leaves`` leaves.

    ``runs`` holds the sibling groups. Slots past the last leaf are zero-filled.
    """

    height: int
    n_leaves: int
    runs: np.ndarray

    @classmethod
    def build(cls, leaf_digests: bytes, height: int) -> tuple[MerkleBlock, bytes]:
        """Build a block from concatenated leaf digests and return it with its root digest.

        Each parent is the SHA-256 of its children's concatenated hex digests.
        """
        groups = np.zeros((count_sibling_groups(height), ARITY, DIGEST_BYTES), np.uint8)
        block = cls(height, len(leaf_digests) // DIGEST_BYTES, groups)
        level_digests = leaf_digests
        for depth in reversed(range(height)):
            offsets, slots, group_sizes = block._locate(
                depth, np.arange(len(level_digests) // DIGEST_BYTES)
            )
            groups[offsets, slots] = np.frombuffer(level_digests, np.uint8).reshape(
                -1, DIGEST_BYTES
            )
            children_hex = block._hex(
                offsets[::ARITY], slots[::ARITY], group_sizes[::ARITY]
            )
            level_digests = b"".join(
                sha256(text.encode()).digest() for text in children_hex
            )
        return block, level_digests

    @classmethod
    def load(cls, height: int, n_leaves: int, buffer: pa.Buffer) -> MerkleBlock:
        return cls(
            height,
            n_leaves,
            np.frombuffer(buffer, np.uint8).reshape(-1, ARITY, DIGEST_BYTES),
        )

    def siblings(
        self, leaf_indices: np.ndarray
    ) -> tuple[list[tuple[str, str]], np.ndarray]:
        """Return the distinct Merkle proof steps for the given leaves, and each leaf's step indices, bottom up.

        A step is a pair of hex strings: a node's left siblings and its right siblings.
        """
        steps = []
        step_indices = np.zeros((len(leaf_indices), self.height), np.int64)
        for level in range(self.height):
            node_indices, inverse = np.unique(
                leaf_indices // ARITY**level, return_inverse=True
            )
            offsets, slots, group_sizes = self._locate(
                self.height - 1 - level, node_indices
            )
            step_indices[:, level] = len(steps) + inverse
            steps += zip(
                self._hex(offsets, np.zeros_like(slots), slots),
                self._hex(offsets, slots + 1, group_sizes),
            )
        return steps, step_indices

    def _locate(
        self, depth: int, node_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sibling group offset, slot within the group and group size for each node at ``depth``."""
        group_indices, slots = np.divmod(node_indices, ARITY)
        n_nodes = -(-self.n_leaves // ARITY ** (self.height - 1 - depth))
        return (
            veb_offset(self.height, depth, group_indices),
            slots,
            np.minimum(n_nodes - group_indices * ARITY, ARITY),
        )

    def _hex(
        self, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[str]:
        return [
            self.runs[offset, start:end].tobytes().hex()
            for offset, start, end in zip(offsets, starts, ends)
        ]
