"""Benchmark decontamination with spaced seeds, using only built-in DataFrame functions.

A document overlaps a benchmark item if they share a window of consecutive words, allowing a few
substitutions. A mask such as ``11110111`` hashes the words at its 1 positions and ignores the rest.
The masks are chosen so that, wherever the substitutions occur, at least one mask fits in the window
and avoids them all, so joining on the hashes has no false negatives. Each candidate match is then
verified against its surrounding words.

The corpus is scanned in place. Its seeds are prefiltered with a Bloom filter of the benchmark's
seeds, so only candidate matches reach the join, regardless of benchmark size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.llm.bloom import BlockedBloomFilter
from wordlean.llm.columns import case_when, let, merge_spans, null_to_empty
from wordlean.llm.frames import ROW_KEY_COLUMNS, join_results, row_key, with_join_hint
from wordlean.session import store

_WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks, validated to detect every qualifying overlap."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111101", "11110111", "11001001111")

    def __post_init__(self) -> None:
        if not self.finds_all(self.window, self.substitutions):
            raise ValueError(
                "these masks would miss some windows with that many substitutions"
            )

    @property
    def shortest(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))

    def finds_all(self, length: int, substitutions: int) -> bool:
        """Return whether some mask avoids the substitutions at any positions in ``length`` words."""
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        return all(
            any(placement.isdisjoint(substituted) for placement in placements)
            for substituted in combinations(range(length), min(substitutions, length))
        )

    def tolerance(self, length: int) -> int:
        """Return how many substitutions ``length`` words allow without risking a missed overlap."""
        return max(
            (n for n in range(self.substitutions + 1) if self.finds_all(length, n)),
            default=0,
        )


def _extract_seeds(texts: DataFrame, keys: list[str], config: SpacedSeeds) -> DataFrame:
    """Return one ``keys, words, position, seed`` row per text, mask and position."""

    def hash_seed(mask_index: int, mask: str) -> Column:
        positions = [
            F.col("position") + offset for offset, bit in enumerate(mask) if bit == "1"
        ]
        return F.xxhash64(
            F.lit(mask_index), *[F.get("hashes", pos) for pos in positions]
        )

    words = F.regexp_extract_all(
        F.lower(null_to_empty("text")), F.lit(_WORD_PATTERN), 0
    )
    spans = F.posexplode(F.lit([len(mask) for mask in config.masks])).alias(
        "mask", "span"
    )
    max_start = F.size("hashes") - F.col("span")
    cases = [
        (F.col("mask") == i, hash_seed(i, mask)) for i, mask in enumerate(config.masks)
    ]
    return (
        texts.select(*keys, words.alias("words"))
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .select("*", spans)
        .withColumn(
            "position",
            F.explode(F.when(max_start >= 0, F.sequence(F.lit(0), max_start))),
        )
        .select(
            *keys,
            "words",
            "position",
            case_when(cases[:-1], cases[-1][1]).alias("seed"),
        )
    )


def _seed_context(config: SpacedSeeds, side: str) -> list[Column]:
    """Return the words that can share a window with a seed, and the seed's offset within them."""
    seed_offset = F.least("position", F.lit(config.window - config.shortest))
    words = F.slice(
        "words", F.col("position") - seed_offset + 1, seed_offset + config.window
    )
    return [words.alias(f"{side}_words"), seed_offset.alias(f"{side}_lead")]


def _verified_span(config: SpacedSeeds) -> Column:
    """Return the document span covered by matching windows around a seed hit, or null if none."""
    seed_offset = F.least("doc_lead", "item_lead")
    width = F.col("width")
    tolerance = F.lit(
        [config.tolerance(length) for length in range(config.window + 1)]
    )[width]
    doc_words, item_words = (
        F.slice(
            f"{side}_words",
            F.col(f"{side}_lead") - seed_offset + 1,
            seed_offset + config.window,
        )
        for side in ("doc", "item")
    )

    def find_matching_windows(matches: Column) -> Column:
        def is_within_tolerance(start: Column) -> Column:
            return (
                F.size(F.array_remove(F.slice(matches, start + 1, width), True))
                <= tolerance
            )

        max_start = F.size(matches) - width
        return F.when(
            max_start >= 0,
            F.filter(F.sequence(F.lit(0), max_start), is_within_tolerance),
        )

    def build_span(starts: Column) -> Column:
        origin = F.col("position") - seed_offset
        start = origin + F.array_min(starts)
        end = origin + F.array_max(starts) + width
        return F.when(
            F.size(starts) > 0,
            F.array(F.struct(start.alias("start"), end.alias("end"))),
        )

    word_matches = F.array_compact(
        F.zip_with(doc_words, item_words, lambda a, b: a == b)
    )
    return let(let(word_matches, find_matching_windows), build_span)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds
) -> DataFrame:
    """Return the row key and ``overlaps`` of each document that overlaps the benchmark."""
    item_seeds = _extract_seeds(
        benchmark.select("item_id", "text").distinct(), ["item_id"], config
    )
    width = F.least(F.size("words"), F.lit(config.window)).alias("width")
    index = store(
        item_seeds.select(
            "seed", "item_id", width, *_seed_context(config, "item")
        ).distinct()
    )
    bloom = BlockedBloomFilter.of(index, F.col("seed"))
    doc_seeds = _extract_seeds(docs.select(*row_key(), "text"), ROW_KEY_COLUMNS, config)
    return (
        bloom.probe(doc_seeds, F.col("seed"), "possible")
        .where("possible")
        .select(*ROW_KEY_COLUMNS, "seed", "position", *_seed_context(config, "doc"))
        .join(with_join_hint(index), "seed")
        .select(
            *ROW_KEY_COLUMNS, "item_id", F.explode(_verified_span(config)).alias("span")
        )
        .groupBy(*ROW_KEY_COLUMNS, "item_id")
        .agg(F.collect_set("span").alias("spans"))
        .select(*ROW_KEY_COLUMNS, "item_id", F.inline(merge_spans(F.col("spans"))))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "item_id"))).alias(
                "overlaps"
            )
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``overlaps`` and ``contaminated`` columns for a benchmark of ``item_id, text`` rows.

    Words are lowercased runs of letters and digits. Each overlap is a ``start, end, item_id``
    struct: a maximal range of document words (zero-based) covered by matching windows.

    An item shorter than the window must match in full, with up to ``config.tolerance``
    substitutions. Items shorter than the shortest mask (eight words by default) are too short to
    indicate contamination and never match. Null or empty texts and an empty benchmark also produce
    no matches. Each row is evaluated on its own full text, so null and duplicate ids do not affect
    the result. Benchmark items are deduplicated.
    """
    joined = join_results(docs, _find_overlaps(docs, benchmark, config))
    overlaps = F.col("overlaps")
    return joined.withColumns(
        {
            "overlaps": F.coalesce(overlaps, F.array()),
            "contaminated": overlaps.isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    return join_results(
        docs,
        _find_overlaps(docs, benchmark, config).select(*ROW_KEY_COLUMNS),
        "left_anti",
    )
