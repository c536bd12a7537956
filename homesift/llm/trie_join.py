"""Match 64-bit fingerprints within a Hamming distance using a binary trie self-join.

Trie nodes are traversed in pairs. A pair and its subtrees are pruned as soon as the Hamming distance
between the two prefixes exceeds ``budget``, the maximum allowed distance.

Few pairs can be pruned near the root. However, by the pigeonhole principle, two matching fingerprints
agree on at least one of ``budget + 1`` bit blocks. The trie is therefore built once per block, with that
block rotated to the most significant bits and matched exactly. To handle skewed prefixes, Spark keeps
expanding node pairs until each is small enough for one task, and the tasks finish the traversal locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.llm.words import block_slices
from homesift.operators.components import least_roots
from homesift.operators.skew import join_lookup
from homesift.sources.scratch import materialize, release_materialized

# Each expansion step in Spark multiplies the row count, so tasks take as many leaves as fit in memory.
LEAVES_PER_TASK = 500_000

# Each row assigns `key`, a fingerprint rotated by `turn` bits, to one node of the prefix pair (`low`, `high`).
_PAIR_KEYS = ["turn", "depth", "low", "high"]
_STRIDE = 3
_PAIRS_PER_BLOCK = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, budget: int, leaves_per_task: int = LEAVES_PER_TASK
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the connected components of matching distinct ``fingerprint`` values.

    Each task emits only a spanning forest of its matches, so the edge count of a dense cluster is linear
    in its size. ``leaves_per_task`` affects the query plan but never the components.
    """
    if not 0 <= budget < 32:
        raise ValueError("the Hamming distance must be from 0 to 31")
    depth = 64 // max(budget + 1, 2)
    members = (
        fingerprints.selectExpr(
            "fingerprint", f"explode(sequence(0, {budget * depth}, {depth})) AS turn"
        )
        .selectExpr(
            "turn",
            "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) AS key",
        )
        .selectExpr(
            "key",
            "turn",
            f"{depth} AS depth",
            f"{_key_prefix_sql(depth)} AS low",
            f"{_key_prefix_sql(depth)} AS high",
        )
    )
    ready_dfs, materialized_dfs = [], []
    while depth < 64:
        pair_sizes = members.groupBy(*_PAIR_KEYS).agg(
            F.count("*").alias("n"),
            F.expr(f"count_if({_key_prefix_sql(depth)} = low) AS lows"),
        )
        oversized_pairs = materialize(
            pair_sizes.filter(F.col("n") > leaves_per_task), "crowded-nodes"
        )
        materialized_dfs.append(oversized_pairs)
        if not (num_oversized := oversized_pairs.count()):
            break
        flagged_members = materialize(
            join_lookup(members, oversized_pairs, _PAIR_KEYS, at_most=num_oversized),
            "trie-level",
        )
        materialized_dfs.append(flagged_members)
        ready_dfs.append(flagged_members.filter("n IS NULL").select(members.columns))
        next_depth = min(depth + _STRIDE, 64)
        members = _expand_node_pairs(
            flagged_members.filter("lows > 0 AND (lows < n OR low = high)"),
            depth,
            next_depth,
            budget,
        )
        depth = next_depth
    pairs = (
        reduce(DataFrame.unionByName, ready_dfs, members)
        .repartition(*_PAIR_KEYS)
        .sortWithinPartitions(*_PAIR_KEYS, "key")
    )
    edges = materialize(
        pairs.mapInArrow(partial(_join_pairs, budget=budget), "a long, b long"),
        "trie-links",
    )
    release_materialized(*materialized_dfs)
    return edges


class TrieForest:
    """Path-compressed binary tries over runs of sorted, distinct keys. Node ``i`` is the root of run ``i``.

    The keys under a node differ only in their lowest ``free`` bits; ``first`` is the index of the first
    such key. An internal node's children are ``child`` and ``child + 1``. A leaf has no free bits.
    """

    def __init__(self, keys: np.ndarray, run_starts: np.ndarray):
        low = run_starts
        high = np.append(run_starts[1:], len(keys)) - 1
        levels, num_nodes = [], 0
        while len(low):
            free_bits = _bit_length(keys[low] ^ keys[high])
            is_internal = free_bits > 0
            num_nodes += len(low)
            levels.append(
                (low, free_bits, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            low, high = low[is_internal], high[is_internal]
            split = _first_with_bit(keys, low, high, free_bits[is_internal] - 1)
            low = np.column_stack([low, split]).ravel()
            high = np.column_stack([split - 1, high]).ravel()
        self.first, self.free, self.child = map(np.concatenate, zip(*levels))
        self.key = keys[self.first]

    def links(self, a: np.ndarray, b: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Yield the index pairs of keys within Hamming distance ``budget`` under each node pair (``a``, ``b``)."""
        stack = [
            (a[block], b[block]) for block in block_slices(len(a), _PAIRS_PER_BLOCK)
        ]
        while stack:
            a, b = stack.pop()
            a_is_higher = self.free[a] >= self.free[b]
            a, b = np.where(a_is_higher, a, b), np.where(a_is_higher, b, a)
            free_bits = self.free[a]
            within_distance = (
                np.bitwise_count((self.key[a] ^ self.key[b]) >> free_bits) <= budget
            )
            is_match = within_distance & (free_bits == 0)
            should_expand = within_distance & (free_bits > 0)
            yield np.column_stack([self.first[a[is_match]], self.first[b[is_match]]])
            left_children = self.child[a[should_expand]]
            a, b = np.concatenate([left_children, left_children + 1]), np.tile(
                b[should_expand], 2
            )
            stack += [
                (a[block], b[block]) for block in block_slices(len(a), _PAIRS_PER_BLOCK)
            ]


def _key_prefix_sql(depth: int) -> str:
    return f"shiftrightunsigned(key, {64 - depth})"


def _expand_node_pairs(
    members: DataFrame, depth: int, next_depth: int, budget: int
) -> DataFrame:
    """Replace each node pair with its descendant pairs at ``next_depth`` that are within Hamming distance ``budget``."""
    step = next_depth - depth
    key_prefix = _key_prefix_sql(next_depth)
    other_start = f"shiftleft(low ^ high ^ {_key_prefix_sql(depth)}, {step})"
    return (
        members.selectExpr(
            "key",
            "turn",
            f"explode(sequence({other_start}, {other_start} + {2**step - 1})) AS other",
        )
        .filter(f"bit_count({key_prefix} ^ other) <= {budget}")
        .selectExpr(
            "key",
            "turn",
            f"{next_depth}",
            f"least({key_prefix}, other)",
            f"greatest({key_prefix}, other)",
        )
        .toDF("key", *_PAIR_KEYS)
    )


def _join_pairs(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for a sorted partition. Each batch's last node pair is buffered, as it may span batches."""
    buffered = np.empty((5, 0), np.uint64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [
                    batch[name].to_numpy().astype(np.uint64)
                    for name in (*_PAIR_KEYS, "key")
                ],
            ]
        )
        last_pair_start = np.flatnonzero(_group_start_mask(rows[:4]))[-1]
        buffered = rows[:, last_pair_start:]
        if last_pair_start:
            yield _spanning_forest(rows[:, :last_pair_start], budget)
    if buffered.size:
        yield _spanning_forest(buffered, budget)


def _spanning_forest(rows: np.ndarray, budget: int) -> pa.RecordBatch:
    rotation, depth, low, high, keys = rows
    is_pair_start = _group_start_mask(rows[:4])
    run_starts = np.flatnonzero(
        is_pair_start | _group_start_mask(keys[None] >> (64 - depth))
    )
    forest = TrieForest(keys, run_starts)
    # Joining a node with itself reduces to joining the two children of every internal node in its subtree.
    left_children = forest.child[(forest.free > 0) & (low == high)[forest.first]]
    left_roots = np.flatnonzero(~is_pair_start[run_starts]) - 1
    left_nodes = np.concatenate([left_children, left_roots])

    edge_blocks = [np.empty((0, 2), np.int64)]
    num_buffered = 0
    for matches in forest.links(left_nodes, left_nodes + 1, budget):
        edge_blocks.append(matches)
        if (num_buffered := num_buffered + len(matches)) > 4 * len(keys):
            edge_blocks = [_star_edges(len(keys), edge_blocks)]
            num_buffered = 0
    fingerprints = (keys >> rotation | keys << (64 - rotation) % 64).view(np.int64)
    edges = _star_edges(len(keys), edge_blocks)
    return pa.record_batch(
        {"a": fingerprints[edges[:, 0]], "b": fingerprints[edges[:, 1]]}
    )


def _star_edges(num_nodes: int, edge_blocks: list[np.ndarray]) -> np.ndarray:
    """Return one edge linking each non-root node to its root, the smallest node in its connected component."""
    roots = least_roots(num_nodes, np.concatenate(edge_blocks))
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return np.column_stack([roots[non_roots], non_roots])


def _group_start_mask(rows: np.ndarray) -> np.ndarray:
    return np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)


def _first_with_bit(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Binary search for the index of the first key with ``bit`` set, given it is unset at ``low`` and set at ``high``."""
    while (high - low > 1).any():
        middle = (low + high) // 2
        is_set = (keys[middle] >> bit & 1).astype(bool)
        low = np.where(is_set, low, middle)
        high = np.where(is_set, middle, high)
    return high
