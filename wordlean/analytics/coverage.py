"""Greedy maximum coverage: select the words that cover the most tweets for each label.

One pass over the data usually selects several words. It shortlists the words that cover the most
rows and counts rows per subset of that shortlist, producing a table of bounded size. Words are then
selected from that table while they outrank the best word outside the shortlist, whose marginal gain
cannot have increased. The result is identical to selecting one word per pass.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import value_for_label
from wordlean.functions.text import filter_tokens, words
from wordlean.operators.counts import DEFAULT_TOP_N, top_words
from wordlean.operators.tweets import filter_labelled_tweets
from wordlean.session import pin, create_small_dataframe

# Each pass collects at most 2 ** _SHORTLIST_SIZE counts per label to the driver.
_SHORTLIST_SIZE = 16

Gain = tuple[str, int]


def _top_candidates(df: DataFrame) -> dict[str, list[Gain]]:
    """Return each label's shortlist and next-best word with their row counts, highest first."""
    grouped = df.select("label", F.explode("words").alias("word")).groupBy(
        "label", "word"
    )
    top_rows = top_words(
        grouped.agg(F.count("*").alias("n")), ["label"], _SHORTLIST_SIZE + 1
    ).collect()
    candidates = defaultdict(list)
    for row in sorted(top_rows, key=lambda row: row.word_rank):
        candidates[row.label].append((row.word, row.n))
    return candidates


def _shortlisted_words(candidates: Mapping[str, list[Gain]]) -> Column:
    """Filter a row's words to its label's shortlist, or return null if the label has none."""
    return value_for_label(
        {
            label: filter_tokens("words", dict(gains[:_SHORTLIST_SIZE]))
            for label, gains in candidates.items()
        }
    )


def _guaranteed_greedy_picks(
    overlaps: list[tuple[list[str], int]], bounds: list[Gain]
) -> Iterator[Gain]:
    """Yield greedy picks until a word outside the shortlist could rank higher.

    ``overlaps`` holds row counts per word subset; ``bounds`` holds upper bounds on the gains of
    words outside the shortlist.
    """
    while overlaps:
        gains = Counter()
        for subset, n_rows in overlaps:
            gains.update(dict.fromkeys(subset, n_rows))
        word, gain = min(
            [*gains.items(), *bounds], key=lambda entry: (-entry[1], entry[0])
        )
        if word not in gains:
            return
        yield word, gain
        overlaps = [
            (subset, n_rows) for subset, n_rows in overlaps if word not in subset
        ]


def _greedy_max_coverage(df: DataFrame, k: int) -> dict[str, list[Gain]]:
    picks = defaultdict(list)
    while candidates := _top_candidates(df):
        overlaps = (
            df.groupBy("label", _shortlisted_words(candidates).alias("held"))
            .count()
            .collect()
        )
        unfinished = {}
        for label, gains in candidates.items():
            label_overlaps = [
                (subset, n_rows)
                for row_label, subset, n_rows in overlaps
                if row_label == label and subset
            ]
            new_picks = list(
                islice(
                    _guaranteed_greedy_picks(label_overlaps, gains[_SHORTLIST_SIZE:]),
                    k - len(picks[label]),
                )
            )
            picks[label] += new_picks
            if len(picks[label]) < k:
                unfinished[label] = new_picks
        if not unfinished:
            break
        df = pin(df.where(F.array_size(_shortlisted_words(unfinished)) == 0))
    return picks


def covering_words(tweets: DataFrame, k: int = DEFAULT_TOP_N) -> DataFrame:
    """Select up to ``k`` words per label, each covering the most previously uncovered rows."""
    distinct_words = F.sort_array(F.array_distinct(words("text")))
    word_sets = pin(
        filter_labelled_tweets(tweets).select("label", distinct_words.alias("words"))
    )
    label_counts = dict(word_sets.groupBy("label").count().collect())
    report = []
    for label, gains in _greedy_max_coverage(word_sets, k).items():
        n_covered = 0
        for pick_no, (word, n_added) in enumerate(gains, start=1):
            n_covered += n_added
            report.append(
                (label, pick_no, word, n_added, n_covered / label_counts[label] * 100)
            )
    schema = (
        "label string, pick_no int, word string, n_added bigint, reached_pct double"
    )
    return create_small_dataframe(tweets.sparkSession, report, schema)
