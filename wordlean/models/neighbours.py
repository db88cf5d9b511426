"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Each word is assigned to the cell of its nearest centroid. A query probes the few cells with the
nearest centroids and searches them exhaustively. Large cells are split into blocks rather than
truncated. The centroids and the number of cells to probe are fitted on a bounded sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.functions.vectors import l2_norm
from wordlean.operators.ranking import top_k
from wordlean.session import pin, get_shuffle_partitions

_SAMPLE_WORDS, _SAMPLE_QUERIES = 100_000, 500
_MIN_WORDS_PER_CELL = 100
_MAX_CELLS = 8192
_KMEANS_ITERATIONS = 5
_MATMUL_BATCH_SIZE = 256


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    norm = F.array_repeat(
        F.greatest(l2_norm("vector"), F.lit(1e-300)), F.size("vector")
    )
    return vectors.select(
        "word", F.zip_with("vector", norm, lambda x, n: x / n).alias("vector")
    )


def _sample_vectors(vectors: DataFrame, n_rows: int, sample_size: int) -> np.ndarray:
    """Collect a hash-based sample of about ``sample_size`` of the ``n_rows`` word vectors."""
    is_sampled = F.pmod(F.xxhash64("word"), F.lit(n_rows)) < sample_size
    sample = vectors.where(is_sampled).toArrow().sort_by("word")
    return (
        sample["vector"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )


def fit_cells(
    queries: DataFrame, vectors: DataFrame, k: int, recall: float
) -> tuple[np.ndarray, int]:
    """Fit the centroids and estimate how many cells a query must probe to reach ``recall``."""
    n_queries = queries.count()
    n_words = vectors.count()
    if not n_queries or not n_words:
        return np.zeros((1, 1)), 1
    query_sample = _sample_vectors(queries, n_queries, _SAMPLE_QUERIES)
    word_sample = _sample_vectors(vectors, n_words, _SAMPLE_WORDS)
    n_cells = max(
        1, min(math.isqrt(n_words), n_words // _MIN_WORDS_PER_CELL, _MAX_CELLS)
    )
    sums = np.random.default_rng(0).choice(word_sample, n_cells, replace=False)
    batches = np.array_split(
        word_sample, math.ceil(len(word_sample) / _MATMUL_BATCH_SIZE)
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-300)
        cell_ids = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        sums = np.column_stack(
            [np.bincount(cell_ids, column, n_cells) for column in word_sample.T]
        )
    probes_needed = []
    for query in query_sample:
        nearest = np.argpartition(-(word_sample @ query), min(k, len(word_sample) - 1))[
            : k + 1
        ]
        similarity = centroids @ query
        probes_needed += [
            (similarity >= similarity[cell]).sum() for cell in cell_ids[nearest]
        ]
    return centroids, math.ceil(np.quantile(probes_needed, recall))


def _assign_cells(
    vectors: DataFrame, centroids: np.ndarray, n_probes: int
) -> DataFrame:
    """Emit a row for each of a vector's ``n_probes`` nearest centroids, indexed by ``cell``."""
    batch_size = _MATMUL_BATCH_SIZE

    def find_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (
                batch[start : start + batch_size]
                for start in range(0, len(batch), batch_size)
            ):
                matrix = part["vector"].flatten().to_numpy().reshape(len(part), -1)
                similarity = matrix[:, : centroids.shape[1]] @ centroids.T
                cells = np.argpartition(-similarity, n_probes - 1)[:, :n_probes]
                repeated = part.take(np.repeat(np.arange(len(part)), n_probes))
                yield repeated.append_column("cell", pa.array(cells.ravel()))

    return pin(
        vectors.mapInArrow(
            find_nearest_cells, "word string, vector array<double>, cell bigint"
        )
    )


def _replicate_to_tiles(
    vectors: DataFrame, cells: DataFrame, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash each vector to a ``hash_axis`` block in its cell and copy it along ``replica_axis``."""
    tiled = vectors.join(F.broadcast(cells), "cell").select(
        *vectors.columns,
        F.pmod(F.xxhash64("word"), F.col(f"n_{hash_axis}s")).alias(hash_axis),
        F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_axis}s") - 1)).alias(
            replica_axis
        ),
    )
    return tiled.repartition(
        get_shuffle_partitions(vectors.sparkSession),
        "cell",
        *sorted([hash_axis, replica_axis]),
    )


def find_nearest_words(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_size: int = 20_000,
    recall: float = 0.98,
) -> DataFrame:
    """Find the approximate ``k`` nearest other words for each ``word, vector`` in ``queries``.

    ``recall`` is the expected fraction of true neighbours found. Each task multiplies one block of
    queries by one block of words and emits only the top ``k`` candidates per query.
    """
    batch_size = _MATMUL_BATCH_SIZE

    def search_tile(query_block: pa.Table, word_block: pa.Table) -> pa.Table:
        word_block = word_block.sort_by("word")
        n_candidates = min(k + 1, len(word_block))
        top_indices = np.zeros((len(query_block), n_candidates), np.int64)
        cosines = np.zeros(top_indices.shape)
        if top_indices.size:
            query_matrix, word_matrix = (
                table["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
                for table in (query_block, word_block)
            )
            for start in range(0, len(query_matrix), batch_size):
                products = (
                    query_matrix[start : start + batch_size] @ word_matrix.T
                ).round(9)
                rows = np.arange(len(products))
                for rank in range(n_candidates):
                    max_indices = products.argmax(axis=1)
                    top_indices[start + rows, rank] = max_indices
                    cosines[start + rows, rank] = products[rows, max_indices]
                    products[rows, max_indices] = -np.inf
        return pa.table(
            {
                "word": query_block["word"].take(
                    np.repeat(np.arange(len(query_block)), n_candidates)
                ),
                "neighbour": word_block["word"].take(top_indices.ravel()),
                "cosine": cosines.ravel(),
            }
        )

    def count_blocks(assigned: DataFrame, axis: str) -> DataFrame:
        return assigned.groupBy("cell").agg(
            F.ceil(F.count("*") / block_size).alias(f"n_{axis}s")
        )

    queries = _normalize_vectors(queries)
    vectors = _normalize_vectors(vectors)
    centroids, n_probes = fit_cells(queries, vectors, k, recall)
    # Probe more than k cells to find k neighbours even if each cell holds a single word.
    queries = _assign_cells(
        queries, centroids, min(max(n_probes, k + 1), len(centroids))
    )
    vectors = _assign_cells(vectors, centroids, 1)
    tile_keys = ["cell", "query_block", "word_block"]
    cells = count_blocks(queries, "query_block").join(
        count_blocks(vectors, "word_block"), "cell"
    )
    query_tiles = _replicate_to_tiles(
        queries, cells, "query_block", "word_block"
    ).groupBy(*tile_keys)
    word_tiles = _replicate_to_tiles(
        vectors, cells, "word_block", "query_block"
    ).groupBy(*tile_keys)
    schema = "word string, neighbour string, cosine double"
    candidates = query_tiles.cogroup(word_tiles).applyInArrow(search_tile, schema)
    neighbours = candidates.where(F.col("word") != F.col("neighbour"))
    return top_k(
        neighbours, ["word"], [F.desc("cosine"), "neighbour"], k, "neighbour_rank"
    )
