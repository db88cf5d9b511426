"""Pure-Python reference implementations of the named queries.

They share no code with the library or with its SQL statements. ``REFERENCE_QUERIES`` maps each
query name to a function that takes a folder of tables and returns the expected rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pyarrow.parquet as pq

from tests.support import load_tweets, plain_label, reference_words
from wordlean.functions.stop_words import STOP_WORDS

PADDING = "".join(map(chr, range(33)))
POLAR_LABELS = ("positive", "negative")
LABELS = (*POLAR_LABELS, "neutral", "irrelevant")
REFERENCE_QUERIES = {}


def result(function):
    REFERENCE_QUERIES[function.__name__] = function
    return function


def table(folder, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def load_numbered_lines(folder, table_name):
    return sorted(table(folder, table_name, "line_id", "file_name", "line"))


def load_lines(folder, table_name):
    return [row[1:] for row in load_numbered_lines(folder, table_name)]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def count_values_by_key(pairs):
    return defaultdict(
        Counter, {key: Counter(values) for key, values in group_by_key(pairs).items()}
    )


def rank_top_k(scores, k=None):
    return enumerate(sorted(scores, key=lambda key: (-scores[key], key))[:k], start=1)


def polarity_split(counts):
    positive = counts["positive"]
    negative = counts["negative"]
    total = positive + negative
    return positive, negative, positive / total * 100 if total else None


def is_flipped(*positive_pcts):
    return None not in positive_pcts and min(positive_pcts) < 50 < max(positive_pcts)


def tokens(text):
    return re.findall("[a-z]+", (text or "").lower())


def normalized(text):
    return None if text is None else re.sub("[^a-z \t-\r]", " ", text.lower())


def tokenize_polar_tweets(tweets):
    return [
        (t, plain_label(t), reference_words(t.text))
        for t in tweets
        if plain_label(t) in POLAR_LABELS
    ]


def word_occurrences(folder):
    return [
        (t, label, word)
        for t, label, words in tokenize_polar_tweets(load_tweets(folder))
        for word in words
    ]


def fields(line):
    parts = line.split('"')
    unquoted = "".join(
        part.replace(",", " ") if i % 2 else part for i, part in enumerate(parts)
    )
    return unquoted.split(",")


def record(line):
    """Parse a corpus line into ``(line_format, label, text)``, or return ``None`` if invalid."""
    for line_format, separator in [("comma", ","), ("space", "[ \t-\r]")]:
        parts = [
            part.strip(PADDING)
            for part in re.split(separator, line.strip(PADDING), maxsplit=1)
        ]
        if len(parts) == 2 and parts[0].lower() in POLAR_LABELS:
            return line_format, *parts
    return None


def records(folder):
    return [
        (name, *record(line)[1:])
        for name, line in load_lines(folder, "corpus_lines")
        if record(line)
    ]


def saved_counts(folder):
    field_pattern = '("(?:[^"]|"")*"|(?!")[^,]*)'
    counts = defaultdict(Counter)
    for _, line in load_lines(folder, "count_lines"):
        if match := re.fullmatch(",".join([field_pattern] * 3), line):
            label, word, n = (
                f[1:-1].replace('""', '"') if f[:1] == '"' else f
                for f in match.groups()
            )
            if re.fullmatch(" *[+-]?[0-9]+ *", n) and -(2**63) <= int(n) < 2**63:
                counts[word.strip().lower()][label.strip().lower()] += int(n)
    return counts


@result
def drop_headers(folder):
    lines = load_numbered_lines(folder, "corpus_lines")
    return [row for row in lines if row[2].strip(PADDING).lower() != "sentiment,text"]


@result
def drop_blank_lines(folder):
    trimmed = [
        (*key, line.strip(PADDING))
        for *key, line in load_numbered_lines(folder, "corpus_lines")
    ]
    return [row for row in trimmed if row[2]]


@result
def drop_short_rows(folder):
    parsed = [
        (key, fields(line))
        for *key, line in load_numbered_lines(folder, "export_lines")
    ]
    return [(*key, ",".join(parts)) for key, parts in parsed if len(parts) >= 4]


@result
def normalize_text(folder):
    parsed = [
        (line_id, record(line))
        for line_id, _, line in load_numbered_lines(folder, "corpus_lines")
    ]
    return [(line_id, row[1], normalized(row[2])) for line_id, row in parsed if row]


@result
def validate_export_layout(folder):
    expected_columns = ["group_id", "topic_name", "sentiment", "text"]
    for file_name, lines in group_by_key(load_lines(folder, "export_lines")).items():
        header = lines[0].removeprefix("\ufeff").strip(PADDING).lower().split(",")
        status = (
            "reordered" if sorted(header) == sorted(expected_columns) else "missing"
        )
        status = "ok" if header == expected_columns else status
        n_valid = sum(
            len(f) >= 4 and f[2].strip(PADDING).lower() in LABELS
            for f in map(fields, lines)
        )
        yield file_name, status, len(
            lines
        ), n_valid, status != "reordered" and 2 * n_valid > len(lines)


@result
def blocklist_losses(folder):
    blocked_flags = group_by_key(
        (
            (parts[1], parts[2].strip(PADDING).lower()),
            "Neutral" in line or "Irrelevant" in line,
        )
        for _, line in load_lines(folder, "export_lines")
        if len(parts := fields(line)) >= 4
    )
    for (topic, label), flags in blocked_flags.items():
        if label in POLAR_LABELS:
            yield topic, label, len(flags), sum(flags), sum(flags) / len(flags) * 100


@result
def corpus_file_audit(folder):
    non_data_kinds = {"": "blank", "sentiment,text": "header"}
    for file_name, lines in group_by_key(load_lines(folder, "corpus_lines")).items():
        parsed = [
            record(x) or (non_data_kinds.get(x.strip(PADDING).lower()), "", "")
            for x in lines
        ]
        kind_counts = [
            [row[0] for row in parsed].count(kind)
            for kind in (*non_data_kinds.values(), "comma", "space", None)
        ]
        n_bytes = sum(len(line.encode()) + 1 for line in lines)
        yield file_name, len(lines), n_bytes, *kind_counts, sum(
            len(reference_words(row[2])) for row in parsed
        )


@result
def format_parity_check(folder):
    file_names = {name for name, _ in load_lines(folder, "corpus_lines")}
    counts = count_values_by_key(
        (name, (label, w))
        for name, label, text in records(folder)
        for w in reference_words(text)
    )
    for stem in {name[:-4] for name in file_names}:
        if {f"{stem}.csv", f"{stem}.txt"} <= file_names:
            csv_counts, txt_counts = counts[f"{stem}.csv"], counts[f"{stem}.txt"]
            n_differing = sum(
                csv_counts[key] != txt_counts[key] for key in csv_counts | txt_counts
            )
            yield stem, csv_counts.total(), txt_counts.total(), n_differing, csv_counts == txt_counts


@result
def polarity_drift(folder):
    baseline = saved_counts(folder)
    current = count_values_by_key(
        (w, label.lower())
        for _, label, text in records(folder)
        for w in reference_words(text)
    )
    for word in {*baseline, *current} - {""}:
        old_pct = polarity_split(baseline[word])[2]
        new_pct = polarity_split(current[word])[2]
        if (old_pct, new_pct) != (None, None):
            status = "flipped" if is_flipped(old_pct, new_pct) else "kept"
            yield word, old_pct, new_pct, (
                "new" if old_pct is None else "gone" if new_pct is None else status
            )


@result
def custom_stop_word_counts(folder):
    entries = table(folder, "custom_stop_words", "word", "topic_name")
    custom_stop_words = {
        ((word or "").strip().lower(), topic) for word, topic in entries
    }
    counts = Counter(
        (label, word)
        for tweet, label, word in word_occurrences(folder)
        if not {(word, None), (word, tweet.topic_name)} & custom_stop_words
    )
    return [(*key, n) for key, n in counts.items()]


@result
def tokenize_tweets(folder):
    for tweet in set(load_tweets(folder)):
        words = reference_words(tweet.text)
        yield tweet.tweet_id, normalized(tweet.text), words, len(
            tokens(tweet.text)
        ) - len(words)


@result
def word_spread(folder):
    rows = tokenize_polar_tweets(load_tweets(folder))
    inverted_index = group_by_key(
        ((label, w), (t, n))
        for t, label, words in rows
        for w, n in Counter(words).items()
    )
    for key, postings in inverted_index.items():
        tweets, term_counts = zip(*postings)
        columns = ("tweet_id", "group_id", "topic_name")
        distinct_counts = [
            len({getattr(tweet, col) for tweet in tweets} - {None}) for col in columns
        ]
        yield *key, sum(term_counts), *distinct_counts, max(term_counts)


@result
def vocabulary_coverage(folder):
    for label, counts in count_values_by_key(
        row[1:] for row in word_occurrences(folder)
    ).items():
        running_total, total = 0, counts.total()
        for rank, word in rank_top_k(counts):
            running_total += counts[word]
            yield label, word, counts[
                word
            ], rank, running_total, running_total / total * 100


@result
def stop_word_review(folder):
    rows = [
        (label, tokens(tweet.text))
        for tweet, label, _ in tokenize_polar_tweets(load_tweets(folder))
    ]
    doc_freq = Counter(token for _, terms in rows for token in set(terms))
    for token, counts in count_values_by_key(
        (token, label) for label, terms in rows for token in terms
    ).items():
        if token in STOP_WORDS or 100 * doc_freq[token] >= len(rows):
            yield token, token in STOP_WORDS, *polarity_split(counts), doc_freq[
                token
            ] / len(rows) * 100


@result
def phrase_polarity(folder):
    rows = [
        (label, tuple(tokens(tweet.text)))
        for tweet, label, _ in tokenize_polar_tweets(load_tweets(folder))
    ]
    ngram_counts = count_values_by_key(
        (terms[start : start + n], label)
        for label, terms in rows
        for n in (2, 3)
        for start in range(len(terms) - n + 1)
    )
    for ngram, counts in ngram_counts.items():
        if (
            counts.total() >= 2
            and ngram[0] not in STOP_WORDS
            and ngram[-1] not in STOP_WORDS
        ):
            yield " ".join(ngram), len(ngram), *polarity_split(counts)


@result
def lookup_examples(folder):
    terms = {
        term.strip().lower()
        for (term,) in table(folder, "lookup_requests", "term")
        if term
    }
    matches = group_by_key(
        ((w, label), t) for t, label, w in word_occurrences(folder) if w in terms
    )
    for key, tweets in matches.items():
        sorted_tweets = sorted(
            set(tweets), key=lambda t: (bool(t.posted_at), t.posted_at or 0, t.tweet_id)
        )
        yield from [
            (*key, rank, t.tweet_id, t.text)
            for rank, t in enumerate(sorted_tweets[::-1][:3], 1)
        ]


@result
def topic_sentiment_rollup(folder):
    groups = defaultdict(list)
    for tweet in load_tweets(folder):
        topic = tweet.topic_name
        label = plain_label(tweet)
        label = label if label in LABELS else "other"
        grains = {
            "topic_label": (topic, label),
            "topic": (topic, None),
            "label": (None, label),
        }
        for grain, key in [*grains.items(), ("all", (None, None))]:
            groups[grain, *key].append(reference_words(tweet.text))
    return [
        (*key, len(rows), sum(map(len, rows)), len(set().union(*rows)))
        for key, rows in groups.items()
    ]


def topic_word_occurrences(folder):
    return [
        (t.topic_name, label, word)
        for t, label, word in word_occurrences(folder)
        if t.topic_name is not None
    ]


@result
def topic_top_words(folder):
    for key, counts in count_values_by_key(
        (row[:2], row[2]) for row in topic_word_occurrences(folder)
    ).items():
        yield from [
            (*key, word, counts[word], rank) for rank, word in rank_top_k(counts, 20)
        ]


@result
def topic_word_polarity(folder):
    overall = count_values_by_key(
        (word, label) for _, label, word in topic_word_occurrences(folder)
    )
    by_topic = count_values_by_key(
        ((topic, word), label) for topic, label, word in topic_word_occurrences(folder)
    )
    for (topic, word), counts in by_topic.items():
        polarity = polarity_split(counts)
        other_topics_pct = polarity_split(overall[word] - counts)[2]
        yield topic, word, *polarity, other_topics_pct, is_flipped(
            polarity[2], other_topics_pct
        )


@result
def topic_keywords(folder):
    tweets = [tweet for tweet in load_tweets(folder) if tweet.topic_name is not None]
    counts_by_topic = count_values_by_key(
        (tweet.topic_name, word)
        for tweet in tweets
        for word in reference_words(tweet.text)
    )
    overall = sum(counts_by_topic.values(), Counter())
    avg_topic_size = overall.total() / len(counts_by_topic)
    for topic, counts in counts_by_topic.items():
        scores = {
            word: n * math.log(1 + avg_topic_size / overall[word])
            for word, n in counts.items()
        }
        yield from [
            (topic, word, counts[word], scores[word], rank)
            for rank, word in rank_top_k(scores, 20)
        ]


@result
def topic_similarity(folder):
    for label in POLAR_LABELS:
        vectors = count_values_by_key(
            (topic, word)
            for topic, row_label, word in topic_word_occurrences(folder)
            if row_label == label
        )
        norms = {
            topic: math.hypot(*counts.values()) for topic, counts in vectors.items()
        }
        cosines = defaultdict(dict)
        for a, b in permutations(vectors, 2):
            if dot := sum(
                vectors[a][w] * vectors[b][w]
                for w in vectors[a].keys() & vectors[b].keys()
            ):
                cosines[a][b] = dot / norms[a] / norms[b]
        for topic, scores in cosines.items():
            nearest = rank_top_k(
                {other: round(cosine, 9) for other, cosine in scores.items()}, 5
            )
            yield from [
                (label, topic, other, scores[other], rank) for rank, other in nearest
            ]


@result
def group_sentiment(folder):
    for group_id, tweets in group_by_key(
        (tweet.group_id, tweet) for tweet in load_tweets(folder)
    ).items():
        positive, negative, _ = polarity_split(Counter(map(plain_label, tweets)))
        tie_label = "tied" if positive else "none"
        majority_label = (
            POLAR_LABELS[negative > positive] if positive != negative else tie_label
        )
        top_words = dict(
            rank_top_k(
                Counter(
                    word for tweet in tweets for word in reference_words(tweet.text)
                ),
                1,
            )
        )
        if group_id is not None:
            yield group_id, len(
                tweets
            ), positive, negative, majority_label, top_words.get(1)


def dated_word_occurrences(folder):
    return [
        (t.posted_at.date(), label, word)
        for t, label, word in word_occurrences(folder)
        if t.posted_at
    ]


@result
def trending_words(folder):
    daily_counts = count_values_by_key(
        ((label, day), word) for day, label, word in dated_word_occurrences(folder)
    )
    for (label, day), counts in list(daily_counts.items()):
        prior_week = sum(
            (daily_counts[label, day - timedelta(lag)] for lag in range(1, 8)),
            Counter(),
        )
        scores = {
            word: Fraction(7 * n, prior_week[word] + 7) for word, n in counts.items()
        }
        for rank, word in rank_top_k(scores, 20):
            yield label, day, word, counts[word], prior_week[word], float(
                scores[word]
            ), rank


@result
def word_associations(folder):
    rows_by_label = group_by_key(
        (label, sorted(set(w)))
        for _, label, w in tokenize_polar_tweets(load_tweets(folder))
    )
    for label, rows in rows_by_label.items():
        doc_freq = Counter(word for row in rows for word in row)
        pair_counts = Counter(
            pair
            for row in rows
            for pair in combinations([w for w in row if doc_freq[w] >= 5], 2)
        )
        for (a, b), n in pair_counts.items():
            if n >= 5:
                yield label, a, b, n, doc_freq[a], doc_freq[b], n * len(rows) / (
                    doc_freq[a] * doc_freq[b]
                )


@result
def word_centrality(folder):
    for label, rows in group_by_key(
        row[1:] for row in tokenize_polar_tweets(load_tweets(folder))
    ).items():
        graph = count_values_by_key(
            edge
            for row in rows
            for a, b in pairwise(row)
            if a != b
            for edge in [(a, b), (b, a)]
        )
        weighted_degree = {word: neighbors.total() for word, neighbors in graph.items()}
        scores = dict.fromkeys(graph, 1 / len(graph))
        for _ in range(20):
            contribs = {
                w: sum(
                    scores[src] * weight / weighted_degree[src]
                    for src, weight in neighbors.items()
                )
                for w, neighbors in graph.items()
            }
            scores = {
                word: 0.15 / len(graph) + 0.85 * contrib
                for word, contrib in contribs.items()
            }
        yield from [
            (label, word, weighted_degree[word], score)
            for word, score in scores.items()
        ]


@result
def score_tweets_with_index(folder):
    splits = {
        word: polarity_split(counts) for word, counts in saved_counts(folder).items()
    }
    lexicon = {
        word: split[2]
        for word, split in splits.items()
        if min(split[:2]) >= 0 < max(split[:2])
    }
    for tweet in set(load_tweets(folder)):
        positive_pcts = [
            lexicon[word] for word in reference_words(tweet.text) if word in lexicon
        ]
        score = sum(positive_pcts) / len(positive_pcts) if positive_pcts else None
        prediction = (
            "undecided"
            if score is None or abs(score - 50) <= 1e-9
            else POLAR_LABELS[score < 50]
        )
        yield tweet.tweet_id, len(positive_pcts), score, prediction


@result
def stream_index_upsert(folder):
    rows = tokenize_polar_tweets(set(load_tweets(folder)))
    by_word = group_by_key(
        (w, (label, t.received_at)) for t, label, words in rows for w in words
    )
    for word, occurrences in by_word.items():
        labels, timestamps = zip(*occurrences)
        yield word, *polarity_split(Counter(labels)), max(timestamps)


@result
def stream_weekly_top_words(folder):
    rows = dated_word_occurrences(folder)
    window_counts = count_values_by_key(
        ((day - timedelta(lag), label), w) for day, label, w in rows for lag in range(7)
    )
    for key, counts in window_counts.items():
        yield from [
            (*key, word, counts[word], rank) for rank, word in rank_top_k(counts, 20)
        ]
