"""Similarity self-join for both near-duplicate operators: block by key, then verify exactly.

Candidate pairs are never materialized as rows, so a large group of duplicates causes neither a
large shuffle nor a skewed task:

1. Rows with equal fingerprints are deduplicated into one *node* that records its number of copies.
2. Nodes that share a blocking key form a bucket, labeled with its minimum node id. Buckets with the
   same label merge into a *cell*, so two nodes that share many keys are not shuffled once per key.
3. A large cell is hash-partitioned into blocks. Each pair of blocks is a *tile*, run by one task.
4. A tile is compared as one matrix. A pair counts only in the first cell that contains both nodes.
   The tile emits a link count and one representative edge per node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from farehouse.functions.columns import alias_columns, total
from farehouse.llm.batches import (
    RaggedArray,
    ragged_from_lists,
    find_group_starts,
    map_slices,
    sliced,
    rebatch_by_key,
)
from farehouse.llm.components import connected_components, find_local_roots
from farehouse.llm.frames import join_auto_broadcast, join_bloom_filtered, join_skewed
from farehouse.storage.scratch import materialize, delete_materialized

# Block size trades shuffle volume against memory: a node is replicated once per block of its cell,
# and a task holds the pairwise matrix of two blocks.
_SMALLEST_BLOCK, _LARGEST_BLOCK = 64, 1024
# When sizing blocks, this many payload bytes count as one additional row.
_BYTES_PER_ROW = 8 << 10
_MAX_DENSE_ELEMENTS = 1 << 22
_TILE_KEY = ["cell", "low", "high"]

Comparison = Callable[[range, range], np.ndarray]


class Similarity(Protocol):
    """Candidate generation and verification for a similarity measure."""

    def sign(self, payloads: pa.Array) -> tuple[list[bytes | None], pa.ListArray]:
        """Return a fingerprint and 64-bit blocking keys for each payload.

        Similar payloads should be likely to share a key. Payloads with equal fingerprints must be
        interchangeable. A payload with a null fingerprint is never linked.
        """

    def compare(self, payloads: pa.Array) -> Comparison:
        """Return a function that maps two ranges of these payloads to a mask of similar pairs."""


def link_similar(
    items: DataFrame, similarity: Similarity, block_rows: int | None = None
) -> DataFrame:
    """Link similar items and group them into connected components.

    ``items`` has the columns ``id``, ``payload`` and ``bytes`` (the payload size). Returns
    ``id, n_links, component_id, kept``, with one row per distinct id.

    If an id has several payloads, the one with the smallest hash is used. The null id is never
    linked and is always kept. By default, blocks are sized so that a tile is roughly one task's
    share of the total load.
    """
    items = items.withColumn("pick", xxhash64("payload"))
    signatures = _compute_signatures(items, similarity)
    members = _deduplicate_by_id(signatures)
    nodes = materialize(
        members.dropna()
        .groupBy("fingerprint")
        .agg(
            *alias_columns(
                node="min(id)",
                copies="count(*)",
                load=f"1 + max(bytes) DIV {_BYTES_PER_ROW}",
            )
        )
    )
    cells = _assign_cells(_explode_blocking_keys(signatures, members, nodes))
    candidate_nodes = materialize(cells.join(nodes.drop("fingerprint"), "node"))
    delete_materialized(signatures)
    tiles = _build_tiles(
        candidate_nodes,
        _get_node_payloads(candidate_nodes, items),
        block_rows or _choose_block_size(candidate_nodes),
    )
    links = materialize(
        tiles.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
        .mapInArrow(
            lambda batches: _verify_candidates(batches, similarity),
            "node long, root long, links long",
        )
    )
    delete_materialized(candidate_nodes)
    return _build_item_results(members, nodes, links)


def _compute_signatures(items: DataFrame, similarity: Similarity) -> DataFrame:
    signatures = map_slices(
        items,
        lambda batch: similarity.sign(batch["payload"]),
        "fingerprint binary, keys array<bigint>",
        keep=["id", "pick", "bytes"],
        sized_by="bytes",
    )
    return materialize(signatures)


def _deduplicate_by_id(signatures: DataFrame) -> DataFrame:
    dedup_expr = (
        "min_by(struct(IF(id IS NULL, NULL, fingerprint) AS fingerprint, bytes), pick)"
    )
    return materialize(
        signatures.groupBy("id")
        .agg(*alias_columns(picked=dedup_expr))
        .select("id", "picked.*")
    )


def _explode_blocking_keys(
    signatures: DataFrame, members: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return one ``(node, key)`` row for each blocking key of each node."""
    duplicated_nodes = nodes.where("copies > 1").select("fingerprint", "node")
    duplicates = join_skewed(members, duplicated_nodes, ["fingerprint"], "inner").where(
        "id != node"
    )
    representatives = join_auto_broadcast(
        signatures.dropna(), materialize(duplicates.select("id")), ["id"], "left_anti"
    )
    return representatives.select(col("id").alias("node"), explode("keys").alias("key"))


def _assign_cells(node_keys: DataFrame) -> DataFrame:
    """Return each node that shares a key with another node, with its cells (at most one per key)."""
    buckets = node_keys.groupBy("key").agg(
        *alias_columns(cell="min(node)", last="max(node)")
    )
    shared_buckets = materialize(buckets.where("cell < last").drop("last"))
    assignments = join_bloom_filtered(node_keys, shared_buckets, ["key"], "inner")
    return assignments.groupBy("node").agg(
        sort_array(collect_set("cell")).alias("cells")
    )


def _get_node_payloads(candidate_nodes: DataFrame, items: DataFrame) -> DataFrame:
    candidate_ids = candidate_nodes.select(col("node").alias("id"))
    return (
        join_bloom_filtered(items, candidate_ids, ["id"], "left_semi")
        .groupBy(col("id").alias("node"))
        .agg(*alias_columns(payload="min_by(payload, pick)", bytes="max(bytes)"))
    )


def _choose_block_size(candidate_nodes: DataFrame) -> int:
    n_partitions = int(
        candidate_nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_load = candidate_nodes.agg(total("load * size(cells)")).first()[0]
    return min(max(total_load // (2 * n_partitions), _SMALLEST_BLOCK), _LARGEST_BLOCK)


def _count_blocks_per_cell(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Compute the number of blocks to partition each cell into.

    Nodes that were all compared in the same earlier cell need not be compared again. If they exceed
    one block, they get separate blocks (``met_blocks``), which are paired only with the remaining
    blocks (``open_blocks``). A cell with no other nodes is skipped. A dense cluster is therefore
    compared only once, even if it appears in many cells.
    """
    load_by_first_cell = assignments.groupBy("cell", "home").agg(
        F.sum("load").alias("load")
    )
    cells = load_by_first_cell.groupBy("cell").agg(
        *alias_columns(met_in="min(home)", met="min_by(load, home)", load="sum(load)")
    )
    compared_load = when(col("met_in") < col("cell"), col("met")).otherwise(0)
    isolated_load = when(compared_load > block_rows, compared_load).otherwise(0)
    return cells.where(compared_load < col("load")).select(
        "cell",
        "met_in",
        ceil(isolated_load / block_rows).alias("met_blocks"),
        ceil((col("load") - isolated_load) / block_rows).alias("open_blocks"),
    )


def _build_tiles(
    candidate_nodes: DataFrame, payloads: DataFrame, block_rows: int
) -> DataFrame:
    """Return one row per node and tile. A tile pairs the blocks ``low`` and ``high`` of a cell."""
    # Cap the load so that large payloads cannot give a cell more blocks than nodes.
    capped_load = least("load", lit(max(block_rows // 2, 1)))
    assignment_cols = alias_columns(
        load=capped_load, home="cells[0]", earlier="slice(cells, 1, nth)"
    )
    assignments = candidate_nodes.select("*", posexplode("cells").alias("nth", "cell"))
    assignments = assignments.select("node", "copies", "cell", *assignment_cols)
    already_compared = (col("met_blocks") > 0) & (col("home") == col("met_in"))
    block_hash = xxhash64("node", "cell")
    open_blocks = col("open_blocks")
    block = when(
        already_compared, open_blocks + pmod(block_hash, "met_blocks")
    ).otherwise(pmod(block_hash, open_blocks))
    n_paired_blocks = open_blocks + when(already_compared, 0).otherwise(
        col("met_blocks")
    )
    return (
        join_skewed(
            assignments,
            _count_blocks_per_cell(assignments, block_rows),
            ["cell"],
            "inner",
        )
        .join(payloads, "node")
        .withColumn("block", block)
        .withColumn("to", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns({"low": least("block", "to"), "high": greatest("block", "to")})
        .select(*_TILE_KEY, "block", "node", "copies", "earlier", "payload", "bytes")
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(sliced(batches, "bytes"), _TILE_KEY):
        compare_ranges = similarity.compare(batch["payload"])
        earlier_cells = ragged_from_lists(batch["earlier"])
        low, high, block, copies = (
            batch[c].to_numpy() for c in ("low", "high", "block", "copies")
        )
        link_counts = np.zeros(batch.num_rows, np.int64)
        root_rows = np.arange(batch.num_rows)
        for start, stop in pairwise(
            [*find_group_starts(batch, _TILE_KEY).tolist(), batch.num_rows]
        ):
            left = right = range(start, stop)
            if low[start] != high[start]:
                middle = start + int(np.searchsorted(block[start:stop], high[start]))
                left = range(start, middle)
                right = range(middle, stop)
            left_idx, right_idx = _find_new_links(
                compare_ranges, earlier_cells, left, right
            )
            if len(left_idx):
                np.add.at(link_counts, left_idx, copies[right_idx])
                np.add.at(link_counts, right_idx, copies[left_idx])
                roots = find_local_roots(
                    stop - start, left_idx - start, right_idx - start
                )
                root_rows[start:stop] = start + roots
        nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = nodes[find_local_roots(len(nodes), node_idx, node_idx[root_rows])]
        link_totals = np.zeros(len(nodes), np.int64)
        np.add.at(link_totals, node_idx, link_counts)
        yield pa.record_batch(
            {"node": nodes, "root": roots, "links": link_totals}
        ).filter(link_totals > 0)


def _find_new_links(
    compare_ranges: Comparison, earlier_cells: RaggedArray, left: range, right: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's similar pairs that do not share an earlier cell."""
    pair_mask = (
        count_intersections(earlier_cells.rows(left), earlier_cells.rows(right)) == 0
    )
    if left == right:
        pair_mask = np.triu(pair_mask, 1)
    if pair_mask.any():
        pair_mask &= compare_ranges(left, right)
    left_idx, right_idx = np.nonzero(pair_mask)
    return left_idx + left.start, right_idx + right.start


def count_intersections(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    shape = len(left.offsets) - 1, len(right.offsets) - 1
    counts = np.zeros(shape)
    if not (len(left.values) and len(right.values)):
        return counts
    values, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    codes_by_side = np.split(codes, [len(left.values)])
    is_common = np.logical_and(
        *(np.bincount(side, minlength=len(values)) for side in codes_by_side)
    )
    columns = np.where(is_common, np.cumsum(is_common) - 1, -1)
    coords = [
        (sets.owners(), columns[side])
        for sets, side in zip((left, right), codes_by_side)
    ]
    n_common = int(is_common.sum())
    chunk_size = _MAX_DENSE_ELEMENTS // max(shape)
    for start in range(0, n_common, chunk_size):
        width = min(chunk_size, n_common - start)
        indicators = [np.zeros((size, width), np.float32) for size in shape]
        for matrix, (row, column) in zip(indicators, coords):
            in_chunk = (column >= start) & (column < start + width)
            matrix[row[in_chunk], column[in_chunk] - start] = 1
        counts += indicators[0] @ indicators[1].T
    return counts


def _build_item_results(
    members: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    roots = connected_components(links.where("root < node"))
    linked_nodes = (
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(roots, "node", "left")
        .where("copies > 1 OR links > 0")
        .select(
            "fingerprint",
            *alias_columns(n="copies - 1 + nvl(links, 0)", root="nvl(root, node)"),
        )
    )
    return join_skewed(members, linked_nodes, ["fingerprint"], "left").select(
        "id",
        *alias_columns(
            n_links="nvl(n, 0)",
            component_id="nvl(root, id)",
            kept="id <=> nvl(root, id)",
        ),
    )
