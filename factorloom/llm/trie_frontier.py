"""Find all word pairs at edit distance 1 with a breadth-first traversal of a trie stored in DataFrames.

A state ``(word, position, node, edits)`` has consumed ``position`` characters of its word and is at
``node``, the prefix matched so far. Each level joins the frontier with that level's edges. A state
that reaches a leaf with one edit is a match. Three optimizations keep the frontier small:

- Every word also traverses a trie of the reversed words, and edits are only allowed in the second half
  of either traversal (Mihov and Schulz, 2004). This avoids fan-out near the root, which all words share.
- The edit is applied at the first mismatch, and to only one word of the pair: a deletion from the
  longer word, or a substitution in the word with the smaller character.
- Edges are path-compressed, so the number of levels does not grow with word length.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom import cluster
from factorloom.operators.matrices import Batches, map_batches

# Prefix added to each state's word to identify the trie it belongs to.
FORWARD, BACKWARD = ">", "<"
STATE_FIELDS = "word string, position int, node string, edits int, is_leaf boolean"
BROADCAST_EDGE_BYTES = 8 << 20
SHARED_LEVELS = 7
STATES_PER_TASK = 100_000
CHARS_PER_TASK = 20_000_000


def find_one_edit_pairs(
    words_df: DataFrame, shared_levels: int = SHARED_LEVELS
) -> DataFrame:
    """Return the unique pairs (``a``, ``b``) at edit distance 1 among distinct, non-null ``word`` values.

    An edit inserts, deletes or substitutes one code point. Few states remain after ``shared_levels`` levels,
    but a chain such as "noo", "nooo", "noooo" can need thousands. From that level on, the traversal
    finishes in a single task as soon as the frontier is small enough.
    """
    encoded_words = F.array(
        F.concat(F.lit(FORWARD), "word"), F.concat(F.lit(BACKWARD), F.reverse("word"))
    )
    initial_state = {
        "position": F.lit(1),
        "node": F.substring("word", 1, 1),
        "edits": F.lit(0),
    }
    frontier = words_df.select(F.explode(encoded_words).alias("word")).withColumns(
        initial_state
    )
    levels = []
    while True:
        levels.append(
            cluster.checkpoint(_advance_frontier(frontier, _build_edges(frontier)))
        )
        frontier = levels[-1].where(~F.col("is_leaf")).drop("is_leaf")
        if frontier.isEmpty():
            break
        if len(levels) >= shared_levels and _fits_single_task(frontier):
            levels.append(
                map_batches(frontier.repartition(1), _traverse_locally, STATE_FIELDS)
            )
            break
    word_pair = _decode_word("word"), _decode_word("node")
    matches_df = reduce(DataFrame.union, levels).where("is_leaf")
    return matches_df.select(
        F.least(*word_pair).alias("a"), F.greatest(*word_pair).alias("b")
    ).distinct()


def _fits_single_task(frontier: DataFrame) -> bool:
    n_states, n_chars = frontier.agg(F.count("*"), F.sum(F.length("word"))).first()
    return n_states <= STATES_PER_TASK and n_chars <= CHARS_PER_TASK


def _next_char(lookahead: int = 0) -> Column:
    """Return a state's next character, or an empty string at the end of the word."""
    return F.substring("word", F.col("position") + 1 + lookahead, 1)


def _decode_word(col_name: str) -> Column:
    unprefixed = F.substr(col_name, F.lit(2))
    return F.when(
        F.col(col_name).startswith(BACKWARD), F.reverse(unprefixed)
    ).otherwise(unprefixed)


def _build_edges(frontier: DataFrame) -> DataFrame:
    """Build the outgoing edges of the frontier's nodes: ``node``, first ``letter``, ``child`` and ``is_leaf``.

    The unedited states are exactly the words under those nodes. The longest common prefix of a branch
    equals that of its min and max words, so large branches are partially aggregated before the shuffle.
    """
    branches = frontier.where(F.col("edits") == 0).groupBy(
        "node", _next_char().alias("letter")
    )
    word_ranges = branches.agg(
        F.min("word").alias("first"), F.max("word").alias("last")
    )
    char_matches = F.zip_with(
        F.split("first", ""),
        F.split("last", ""),
        lambda left, right: left.eqNullSafe(right),
    )
    common_prefix = F.left(
        "first", (F.array_position(char_matches, False) - 1).cast("int")
    )
    is_leaf = F.col("first") == F.col("last")
    child = F.when(is_leaf, F.col("first")).otherwise(common_prefix)
    edges = word_ranges.select(
        "node", "letter", child.alias("child"), is_leaf.alias("is_leaf")
    )
    return cluster.broadcast_if_small(
        edges,
        2 * F.octet_length("node") + F.octet_length("child"),
        BROADCAST_EDGE_BYTES,
    )


def _advance_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance the states by one level. A node has at most one edge per character, which bounds join fan-out."""
    position = F.col("position")
    edits = F.col("edits")
    may_edit = (edits == 0) & (2 * position >= F.length("word")) & (_next_char() != "")
    skip_options = F.when(
        may_edit & (_next_char() != _next_char(1)), F.lit([0, 1])
    ).otherwise(F.lit([0]))
    states = (
        frontier.withColumn("skip", F.explode(skip_options))
        .withColumns(
            {"position": position + F.col("skip"), "edits": edits + F.col("skip")}
        )
        .withColumns({"own": _next_char(), "may_edit": may_edit})
    )
    is_substitution = F.col("may_edit") & (F.col("letter") > F.col("own"))
    target = F.concat("node", "letter", F.substr("word", position + 2))
    matches_other_word = (target == F.col("child")) & (target != F.col("word"))
    return (
        states.join(edges, "node")
        .where((F.col("letter") == F.col("own")) | is_substitution)
        .where(
            F.when(F.col("is_leaf"), matches_other_word).otherwise(
                target.startswith(F.col("child"))
            )
        )
        .select(
            "word",
            (position + F.length("child") - F.length("node")).alias("position"),
            F.col("child").alias("node"),
            (edits + is_substitution.cast("int")).alias("edits"),
            "is_leaf",
        )
    )


def _traverse_locally(batches: Batches) -> Batches:
    """Traverse the remaining levels of a small frontier in memory and yield the leaf states."""
    frontier = [
        tuple(state.values()) for batch in batches for state in batch.to_pylist()
    ]
    matches = []
    while frontier:
        branches, edges, next_frontier = defaultdict(list), defaultdict(dict), []
        for word, position, node, edits in frontier:
            if not edits:
                branches[node, word[position : position + 1]].append(word)
        for (node, char), branch_words in branches.items():
            edges[node][char] = commonprefix(branch_words), len(branch_words) == 1
        for word, position, node, edits in frontier:
            next_char = word[position : position + 1]
            transitions = [(next_char, position, edits)]
            if next_char and not edits and 2 * position >= len(word):
                transitions += [
                    (char, position, 1) for char in edges[node] if char > next_char
                ]
                transitions += [
                    (char, position + 1, 1)
                    for char in {word[position + 1 : position + 2]} - {next_char}
                ]
            for char, offset, n_edits in (
                transition for transition in transitions if transition[0] in edges[node]
            ):
                (child, is_leaf), target = (
                    edges[node][char],
                    node + char + word[offset + 1 :],
                )
                if word != target == child if is_leaf else target.startswith(child):
                    (matches if is_leaf else next_frontier).append(
                        (word, offset + len(child) - len(node), child, n_edits)
                    )
        frontier = next_frontier
    state_type = pa.struct(
        {
            "word": pa.string(),
            "position": pa.int32(),
            "node": pa.string(),
            "edits": pa.int32(),
        }
    )
    yield pa.RecordBatch.from_struct_array(pa.array(matches, state_type)).append_column(
        "is_leaf", pa.repeat(True, len(matches))
    )
