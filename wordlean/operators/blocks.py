"""Block-partitioned vector aggregation between words and the bags that contain them.

Iterative models alternate two sums: over the words of each bag, and over the bags of each word. The
bags are partitioned once into a few large blocks and cached. Each pass sends a block the vectors of
its words, computes both sums locally, and returns one partial sum per word. Shuffle size therefore
scales with the blocks' vocabularies rather than with the number of word occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wordlean.functions.vectors import build_vector
from wordlean.operators.joins import LookupTable, JoinStrategy
from wordlean.operators.ranking import position_in_partition
from wordlean.session import cached, pin

_MENTIONS_PER_CHUNK = 1 << 19
_MENTIONS_PER_BLOCK = 50_000_000
_TABLE_BYTES_PER_BLOCK = 128 << 20
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Chunk:
    """A batch of non-empty bags within a task, with their other ``columns``.

    ``ids`` holds the word ID of every occurrence, in bag order. ``known`` is a mask, indexed by word
    ID, of the words present in the vector table. Missing words get a zero vector.
    """

    ids: np.ndarray
    sizes: np.ndarray
    known: np.ndarray
    columns: dict[str, pa.Array]

    def per_bag(
        self, vectors: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum the word vectors in each bag, optionally scaled by per-occurrence ``weights``."""
        offsets = np.cumsum(self.sizes) - self.sizes
        sums = []
        for column in vectors.T:
            terms = column.take(self.ids)
            sums.append(
                np.add.reduceat(terms if weights is None else terms * weights, offsets)
            )
        return np.array(sums).T

    def per_word(self, *values: np.ndarray) -> np.ndarray:
        """Sum each array of per-bag values by word."""
        bag_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return np.column_stack(
            [np.bincount(self.ids, column.take(bag_ids)) for column in values]
        )

    def mentions(self) -> np.ndarray:
        """Count the occurrences of each word."""
        return np.bincount(self.ids)


# Maps a chunk and its word vectors to a matrix with one row per word or per bag.
ChunkFunction = Callable[[Chunk, np.ndarray], np.ndarray]


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack bags into one row per chunk, with its distinct ``words`` and other columns as arrays."""

    def encode_chunk(bags: pa.Table) -> pa.RecordBatch:
        columns = {name: bags[name].combine_chunks() for name in bags.column_names}
        words = columns.pop("words")
        encoded = pc.dictionary_encode(words.flatten())
        word_columns = {
            "words": encoded.dictionary,
            "ids": encoded.indices,
            "sizes": words.value_lengths(),
        }
        return pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(v)], v)
                for name, v in (word_columns | columns).items()
            }
        )

    pending, n_occurrences = [], 0
    for batch in batches:
        pending.append(batch)
        n_occurrences += len(batch["words"].flatten())
        if n_occurrences >= _MENTIONS_PER_CHUNK:
            yield encode_chunk(pa.Table.from_batches(pending))
            pending, n_occurrences = [], 0
    if n_occurrences:
        yield encode_chunk(pa.Table.from_batches(pending))


def _map_chunks(
    chunk_fn: ChunkFunction, packed: pa.Table, entries: pa.Table
) -> Iterator[tuple]:
    """Yield each chunk of a block, its word indices in ``entries``, and its ``chunk_fn`` result."""
    vector_column = entries["vector"].combine_chunks()
    has_vector = vector_column.is_valid().to_numpy(zero_copy_only=False)
    values = vector_column.flatten().to_numpy()
    vectors = np.zeros((len(has_vector), entries["width"][0].as_py()), values.dtype)
    vectors[has_vector] = values.reshape(-1, vectors.shape[1])
    all_indices = pc.index_in(
        pc.list_flatten(packed["words"]), entries["word"]
    ).to_numpy()
    bounds = np.cumsum(pc.list_value_length(packed["words"]).to_numpy())
    names = [name for name in packed.column_names if name not in ("block", "words")]
    for row, indices in enumerate(np.split(all_indices, bounds[:-1])):
        columns = {name: packed[name][row].values for name in names}
        ids, sizes = (
            columns.pop(name).to_numpy().astype(np.intp) for name in ("ids", "sizes")
        )
        chunk = Chunk(ids, sizes, has_vector[indices], columns)
        yield chunk, indices, chunk_fn(chunk, vectors[indices])


def _append_matrix_column(columns: dict, name: str, matrix: np.ndarray) -> pa.Table:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    table = pa.table(
        {**columns, name: pa.ListArray.from_arrays(offsets, matrix.ravel())}
    )
    return pa.Table.from_batches(table.to_batches(_ROWS_PER_BATCH))


@dataclass(frozen=True)
class WordBlocks:
    """Block-partitioned bags, reusable across ``word, vector`` tables of the same ``width``."""

    chunks: DataFrame
    needs: DataFrame
    route: JoinStrategy
    n_blocks: int
    width: int

    def per_word(
        self, table: DataFrame, chunk_fn: ChunkFunction, size: int
    ) -> DataFrame:
        """Aggregate the ``size`` values from ``chunk_fn`` into ``sums`` for each ``word``."""

        def process_block(packed: pa.Table, entries: pa.Table) -> pa.Table:
            sums = np.zeros((len(entries), size))
            for _, indices, result in _map_chunks(chunk_fn, packed, entries):
                sums[indices] += result
            return _append_matrix_column({"word": entries["word"]}, "sums", sums)

        # Words are unique within a block, so map-side aggregation would not reduce the shuffle.
        partial_sums = self._meet(
            table, process_block, "word string, sums array<double>"
        ).repartition("word")
        return partial_sums.groupBy("word").agg(
            build_vector(size, "sum(sums[{i}])").alias("sums")
        )

    def per_bag(
        self, table: DataFrame, chunk_fn: ChunkFunction, *columns: str
    ) -> DataFrame:
        """Return each bag's ``columns`` and the ``values`` computed by ``chunk_fn``.

        ``values`` has the same element type as the input vectors.
        """

        def process_block(packed: pa.Table, entries: pa.Table) -> pa.Table:
            return pa.concat_tables(
                _append_matrix_column(
                    {name: chunk.columns[name] for name in columns}, "values", result
                )
                for chunk, _, result in _map_chunks(chunk_fn, packed, entries)
            )

        schema = StructType()
        for name in columns:
            schema.add(name, self.chunks.schema[name].dataType.elementType)
        schema.add("values", ArrayType(table.schema["vector"].dataType.elementType))
        return self._meet(table, process_block, schema)

    def _meet(
        self, table: DataFrame, block_fn: Callable, schema: StructType | str
    ) -> DataFrame:
        entries = (
            self.route.join(self.needs, table.select("word", "vector"), "left")
            .repartitionById(self.n_blocks, "block")
            .withColumn("width", F.lit(self.width))
        )
        blocks = self.chunks.groupBy("block").cogroup(entries.groupBy("block"))
        return blocks.applyInArrow(block_fn, schema)


def _choose_block_count(packed: DataFrame, table: LookupTable) -> int:
    """Return the smallest multiple of the core count that keeps blocks within the size limits.

    Small inputs get fewer blocks.
    """
    cores = packed.sparkSession.sparkContext.defaultParallelism
    n_occurrences = packed.agg(F.sum(F.size("ids"))).first()[0] or 1
    n_bytes = table.totals.n_bytes or 0
    min_blocks = max(
        n_occurrences / _MENTIONS_PER_BLOCK, n_bytes / _TABLE_BYTES_PER_BLOCK
    )
    # Use at least two blocks, since Spark would reshuffle a single partition on every pass.
    max_blocks = max(2, math.ceil(n_occurrences / _MENTIONS_PER_CHUNK))
    return min(math.ceil(min_blocks / cores) * max(2, cores), max_blocks)


@contextmanager
def word_blocks(
    bags: DataFrame, table: LookupTable, width: int
) -> Iterator[WordBlocks]:
    """Partition and cache non-empty bags in blocks sized for tables about as large as ``table``."""
    other_columns = [name for name in bags.columns if name != "words"]
    schema = StructType.fromDDL("words array<string>, ids array<int>, sizes array<int>")
    for name in other_columns:
        schema.add(name, ArrayType(bags.schema[name].dataType))
    packed = bags.where(F.size("words") > 0).mapInArrow(_pack_chunks, schema)
    packed = pin(
        packed.withColumn("block", F.spark_partition_id() + position_in_partition())
    )
    n_blocks = _choose_block_count(packed, table)
    assigned = packed.withColumn("block", (F.col("block") % n_blocks).cast("int"))
    # The join key is not skewed: each word appears at most once per block.
    join_strategy = table.route_by(F.lit(1), ["word"])
    with cached(
        assigned.repartitionById(n_blocks, "block").sortWithinPartitions("block")
    ) as chunks:
        block_words = pin(
            chunks.select("block", F.explode("words").alias("word")).distinct()
        )
        with join_strategy.laid_out(block_words) as partitioned_words:
            yield WordBlocks(chunks, partitioned_words, join_strategy, n_blocks, width)
