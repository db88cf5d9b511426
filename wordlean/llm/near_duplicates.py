"""Near-duplicate detection using a chosen-path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Documents
are routed down random trees, branching at each node on a few of their MinHash values, so similar
documents tend to share nodes. Small nodes are compared exhaustively, and the number of independent
trees is chosen to meet the target recall. Every match is verified against the full shingle sets.

Only connected components are needed, which avoids quadratic cost on clusters of duplicates:

* Identical sets are deduplicated before the trees are built.
* Each set is first compared with a pivot, the most central set of its nodes, which resolves most
  clusters.
* After that, only sets in different components are compared. A node counts as small if few of its
  members are outside its largest component, and is pruned if none are.

A node that is still large at maximum depth is also compared exhaustively, in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.llm.batches import map_texts, run_starts, rebatch_by_key
from wordlean.llm.frames import with_join_hint, with_struct_fields, deduplicate_docs
from wordlean.llm.minhash import ChosenPathConfig, signature_matrix
from wordlean.operators.graphs import connected_components
from wordlean.session import get_shuffle_partitions, store

_SHINGLES_PER_CELL = 400_000
_PAIR_BATCH_SIZE = 4096
_SKETCH_COLUMNS = ["n_shingles", "signature", "parity"]


def _tag_docs(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text`` and a ``tag`` hash that distinguishes texts sharing an id."""
    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(
        doc_id.alias("doc_id"), "text", F.xxhash64(doc_id, "text").alias("tag")
    )


def _map_groups(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list[np.ndarray]],
    output_cols: list[str],
) -> DataFrame:
    """Apply ``func`` per ``group`` to get ``bigint`` columns. Small groups share Arrow batches."""

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            offsets = [*run_starts(batch["group"].to_numpy()).tolist(), len(batch)]
            results = [func(batch[start:stop]) for start, stop in pairwise(offsets)]
            yield pa.record_batch(
                [np.concatenate(parts) for parts in zip(*results)], output_cols
            )

    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), "group")
    schema = ", ".join(f"{name} bigint" for name in output_cols)
    return partitioned.sortWithinPartitions("group").mapInArrow(apply_to_groups, schema)


def _expand_child_nodes(
    members: DataFrame, keys: list[str], config: ChosenPathConfig
) -> DataFrame:
    """Run one branching round from ``nodes``, returning a ``keys, node`` row per node reached."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["nodes"].flatten().to_numpy().astype(np.uint64)
            row_indices = pc.list_parent_indices(batch["nodes"]).to_numpy()
            nodes, row_indices = config.descend(
                nodes, row_indices, signature_matrix(batch)
            )
            key_batch = batch.select(keys).take(row_indices)
            yield key_batch.append_column("node", pa.array(nodes.view(np.int64)))

    schema = ", ".join(f"{name} bigint" for name in [*keys, "node"])
    return members.select(*keys, "signature", "nodes").mapInArrow(
        expand_batches, schema
    )


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Compare full sets within each ``group`` and link each tag to its local component's root."""

    def find_spanning_edges(group: pa.RecordBatch) -> list[np.ndarray]:
        indices = roots = np.arange(len(group))
        adjacency = (
            config.exact_links(group["text"])
            if len(group) > 1
            else np.zeros((1, 1), bool)
        )
        while (
            roots
            != (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
        ).any():
            roots = min_roots[min_roots]
        keys = [group[name].to_numpy() for name in ("tag", "doc_id")]
        return [
            key[endpoint[roots != indices]]
            for key in keys
            for endpoint in (indices, roots)
        ]

    with_texts = groups.distinct().join(texts.hint("merge"), "tag")
    return store(
        _map_groups(
            with_texts, find_spanning_edges, ["tag", "root_tag", "doc_id", "root_id"]
        )
    )


def _with_cells(
    members: DataFrame, keys: list[str], config: ChosenPathConfig
) -> DataFrame:
    """Add a ``cell`` column that splits rows with the same ``keys`` into size-bounded buckets."""
    load = F.greatest(
        F.count("*") / config.cell_size, F.sum("n_shingles") / _SHINGLES_PER_CELL
    )
    hot_keys = (
        members.groupBy(*keys).agg(F.ceil(load).alias("n_cells")).where("n_cells > 1")
    )
    cell = F.xxhash64(*keys, F.pmod("tag", F.col("n_cells")))
    return members.join(with_join_hint(store(hot_keys)), keys, "left").withColumn(
        "cell", cell
    )


def _sets_with_shared_nodes(
    sets: DataFrame, n_trees: int, config: ChosenPathConfig
) -> DataFrame:
    """Return the sets that share ``nodes`` after the first round, with those nodes' total size."""
    at_roots = sets.withColumn("nodes", F.sequence(F.lit(1), F.lit(n_trees)))
    assignments = _expand_child_nodes(at_roots, ["tag"], config)
    shared_nodes = store(assignments.groupBy("node").count().where("count > 1"))
    return store(
        assignments.join(with_join_hint(shared_nodes), "node")
        .groupBy("tag")
        .agg(F.collect_list("node").alias("nodes"), F.sum("count").alias("centrality"))
        .join(sets.select("tag", *_SKETCH_COLUMNS), "tag")
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Assign each set a ``pivot``: the set that most often has the top centrality in its nodes."""
    assignments = members.select(
        F.explode("nodes").alias("node"), "tag", "n_shingles", "centrality"
    )
    most_central = F.max(F.struct("centrality", "tag"))["tag"]
    centres = assignments.groupBy("node").agg(most_central.alias("centre"))
    return store(
        assignments.join(with_join_hint(store(centres)), "node")
        .groupBy("tag", "n_shingles")
        .agg(F.mode("centre", deterministic=True).alias("pivot"))
    )


def _with_components(
    pivot_assignments: DataFrame, edges: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return each set's current ``component`` and its ``cell``.

    Cells group sets by pivot and by whether they are in that pivot's component.
    """
    components = with_join_hint(
        store(connected_components(edges.select("tag", "root_tag")))
    )
    labelled = (
        pivot_assignments.join(components.toDF("tag", "component"), "tag", "left")
        .join(components.toDF("pivot", "of_pivot"), "pivot", "left")
        .withColumn("component", F.coalesce("component", "tag"))
        .withColumn("settled", F.col("component").eqNullSafe(F.col("of_pivot")))
    )
    return _with_cells(labelled, ["pivot", "settled"], config).select(
        "tag", "component", "cell"
    )


def _filter_multi_component_nodes(assignments: DataFrame) -> DataFrame:
    """Filter ``node, tag, component`` rows to the nodes that span multiple components.

    ``is_inside`` flags members of the node's largest component. ``n_inside`` and ``n_outside``
    count the node's members inside and outside that component.
    """
    largest = F.max(F.struct("count", "component"))
    node_stats = (
        assignments.groupBy("node", "component")
        .count()
        .groupBy("node")
        .agg(
            largest["component"].alias("major"),
            largest["count"].alias("n_inside"),
            (F.sum("count") - largest["count"]).alias("n_outside"),
        )
    )
    mixed_nodes = assignments.join(
        with_join_hint(store(node_stats.where("n_outside > 0"))), "node"
    )
    is_inside = (F.col("component") == F.col("major")).alias("is_inside")
    return store(mixed_nodes.select("node", "tag", is_inside, "n_inside", "n_outside"))


def _expand_to_leaves(
    members: DataFrame, n_rounds: int, config: ChosenPathConfig
) -> DataFrame:
    """Expand multi-component nodes until small or at maximum depth, and return the leaf rows."""
    is_small = F.col("n_outside") <= config.leaf_size
    leaves = []
    frontier = _filter_multi_component_nodes(
        members.select(F.explode("nodes").alias("node"), "tag", "component")
    )
    for _ in range(1, n_rounds):
        large_nodes = frontier.where(~is_small)
        if large_nodes.isEmpty():
            break
        leaves.append(frontier.where(is_small))
        to_expand = large_nodes.groupBy("tag").agg(
            F.collect_list("node").alias("nodes")
        )
        to_expand = to_expand.join(members.drop("nodes"), "tag")
        frontier = _filter_multi_component_nodes(
            store(_expand_child_nodes(to_expand, ["tag", "component"], config))
        )
    return reduce(DataFrame.union, leaves, frontier)


def _find_candidate_groups(
    leaves: DataFrame, members: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Compare sketches within each leaf and assign cross-component candidates to a ``group``.

    A group identifies a pair of cells, so a set's text is shuffled once per cell in which it has
    candidate matches.
    """

    def find_tile_candidates(tile: pa.RecordBatch) -> list[np.ndarray]:
        tags, cells, components = (
            tile[name].to_numpy() for name in ("tag", "cell", "component")
        )
        unique_cells, cell_idx = np.unique(cells, return_inverse=True)
        has_candidate = np.zeros((len(tile), len(unique_cells)), bool)
        cross_component_pairs = np.argwhere(components[:, None] < components)
        for offset in range(0, len(cross_component_pairs), _PAIR_BATCH_SIZE):
            pairs = cross_component_pairs[offset : offset + _PAIR_BATCH_SIZE]
            left, right = pairs[config.may_link(tile, *pairs.T)].T
            has_candidate[left, cell_idx[right]] = has_candidate[
                right, cell_idx[left]
            ] = True
        row_idx, other_cell_idx = np.nonzero(has_candidate)
        return [cells[row_idx] + unique_cells[other_cell_idx], tags[row_idx]]

    # Outer blocks (sets outside the largest component) are numbered first and paired with every
    # other block. Inner blocks are paired only with outer blocks.
    n_outer, n_inner = (
        F.ceil(F.col(n) / config.leaf_size) for n in ("n_outside", "n_inside")
    )
    is_inside = F.col("is_inside")
    own_block = F.col("own")
    other_block = F.col("other")
    block_id = F.when(is_inside, n_outer + F.pmod("tag", n_inner)).otherwise(
        F.pmod("tag", n_outer)
    )
    n_paired_blocks = F.when(is_inside, n_outer).otherwise(n_outer + n_inner)
    tile_id = F.xxhash64(
        "node", F.least(own_block, other_block), F.greatest(own_block, other_block)
    )
    tiles = (
        leaves.withColumn("own", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .where(own_block != other_block)
        .select(tile_id.alias("group"), "tag")
        .join(
            with_join_hint(
                members.select("tag", "component", "cell", *_SKETCH_COLUMNS)
            ),
            "tag",
        )
    )
    return _map_groups(tiles, find_tile_candidates, ["group", "tag"])


def _find_similarity_edges(
    texts: DataFrame, sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return id pairs that span the components of the similarity graph over distinct sets."""
    n_rounds = config.n_rounds(sets.count())
    members = _sets_with_shared_nodes(sets, config.n_trees(n_rounds), config)
    texts = store(
        texts.join(with_join_hint(members.select("tag")), "tag", "left_semi").distinct()
    )
    pivot_assignments = _with_pivots(members)
    pivot_groups = _with_cells(pivot_assignments, ["pivot"], config).select(
        F.col("cell").alias("group"), F.explode(F.array("tag", "pivot")).alias("tag")
    )
    pivot_edges = _verify_candidates(pivot_groups, texts, config)
    members = store(
        members.join(_with_components(pivot_assignments, pivot_edges, config), "tag")
    )
    leaf_edges = _verify_candidates(
        _find_candidate_groups(
            _expand_to_leaves(members, n_rounds, config), members, config
        ),
        texts,
        config,
    )
    return pivot_edges.union(leaf_edges).select("doc_id", "root_id")


def find_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return one row of ``doc_id, n_shingles, component_id, kept`` per input row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    size forms a single shingle. Each component is identified by its smallest document id, and that
    document is kept.

    A null or blank text has no shingles and matches nothing. A row with a null id also matches
    nothing; it has a null component and is kept. Rows with the same id are treated as versions of
    one document: each is compared, and a match on any version links the id. Other columns are
    dropped.
    """
    texts = _tag_docs(docs)
    sketch = map_texts(
        config.sketch,
        "n_shingles bigint, digest binary, signature binary, parity binary",
    )
    sketches = store(with_struct_fields(texts, sketch).drop("text"))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = store(
        valid_sketches.groupBy("digest", *_SKETCH_COLUMNS).agg(
            F.min("doc_id").alias("root_id"),
            F.min_by("tag", "doc_id").alias("tag"),
            F.count("*").alias("n_rows"),
        )
    )
    duplicate_sets = with_join_hint(
        distinct_sets.where("n_rows > 1").select("digest", "root_id")
    )
    edges = valid_sketches.join(duplicate_sets, "digest").select("doc_id", "root_id")
    edges = edges.union(_find_similarity_edges(texts, distinct_sets, config)).where(
        "doc_id != root_id"
    )
    components = store(connected_components(edges).toDF("doc_id", "component_id"))
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(with_join_hint(components), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the original rows that ``find_near_duplicates`` keeps, deduplicating repeated rows."""
    duplicate_ids = store(
        find_near_duplicates(docs, config).where("NOT kept").select("doc_id")
    )
    retained_docs = docs.join(
        with_join_hint(duplicate_ids), docs.doc_id == duplicate_ids.doc_id, "left_anti"
    )
    return deduplicate_docs(retained_docs)
