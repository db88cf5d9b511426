"""Extended lookups: example tweets, phrases, spelling suggestions and point-in-time polarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordlean.functions.labels import POLAR_LABELS, sum_by_label
from wordlean.functions.shares import total_count, positive_percent
from wordlean.functions.text import tokens
from wordlean.operators.joins import LookupTable, get_broadcast_limit, join_lookup
from wordlean.operators.polarity import (
    normalize_requests,
    label_shares,
    get_distinct_requested_words,
)
from wordlean.operators.ranking import make_quantile_bucketizer, top_k
from wordlean.operators.tokens import explode_words
from wordlean.operators.tweets import (
    select_distinct_tweets,
    deduplicate_tweets,
    filter_labelled_tweets,
)
from wordlean.session import pin

_BYTES_PER_FILTER_ROW = 32
_LONGEST_PLAIN_EDIT_KEY = 48


def lookup_examples(tweets: DataFrame, requests: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` latest positive and negative tweets containing each requested word.

    Matches are ranked without their text, which is joined back only for the top ``k``.
    """
    deduplicated = select_distinct_tweets(
        filter_labelled_tweets(tweets), "label", "posted_at", "text"
    )
    tweet_words = explode_words(deduplicated, distinct=True)
    requested_words = LookupTable.of(get_distinct_requested_words(requests))
    # Detect hot keys from the first words of the raw feed to avoid waiting for the shuffle by id.
    route = requested_words.route(explode_words(tweets), ["word"])
    matches = route.join(tweet_words, requested_words.entries, "left_semi")
    latest_first = [F.desc_nulls_last("posted_at"), F.desc("tweet_id")]
    ranked = top_k(matches, ["word", "label"], latest_first, k, "example_rank")
    top_matches = LookupTable.of(
        ranked.select("word", "label", "example_rank", "tweet_id")
    )
    texts = tweets.select("tweet_id", "text")
    if top_matches.fits_broadcast:
        texts = top_matches.join(texts, ["tweet_id"], "left_semi")
    examples = top_matches.entries.join(deduplicate_tweets(texts), "tweet_id")
    return examples.select(*top_matches.entries.columns, "text")


def _phrase_candidates(tweets: DataFrame, phrases: LookupTable) -> DataFrame:
    """Return the n-grams that could match a phrase, along with their ``position``.

    A prefilter maps the hash of a two-token prefix to the lengths of phrases with that prefix. It
    uses as many slots as the broadcast limit allows; collisions only add false-positive candidates.
    """
    row_budget = get_broadcast_limit(tweets.sparkSession) // _BYTES_PER_FILTER_ROW
    n_slots = max(1, row_budget // max(1, phrases.totals.n_lengths))

    def hash_to_slot(position: Column) -> Column:
        prefix_hash = F.xxhash64(
            F.get("tokens", position), F.get("tokens", position + 1)
        )
        return F.pmod(prefix_hash, n_slots).alias("slot")

    prefix_filter = (
        phrases.entries.withColumn("tokens", F.split("phrase", " ", 3))
        .select(hash_to_slot(F.lit(0)), "n_tokens")
        .distinct()
    )
    position = F.col("position")
    n_tokens = F.col("n_tokens")
    ngram = F.array_join(F.slice("tokens", position + 1, n_tokens), " ")
    return (
        tweets.select("tweet_id", "label", tokens("text").alias("tokens"))
        .select("*", F.posexplode_outer("tokens").alias("position", "token"))
        .select("*", hash_to_slot(position))
        .join(F.broadcast(prefix_filter), "slot")
        .where(position + n_tokens <= F.size("tokens"))
        .select("tweet_id", "label", "position", ngram.alias("phrase"))
    )


def lookup_phrases(tweets: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the request count and matching row counts per label for each multi-token term."""
    requested_phrases = (
        requests.select("request_id", tokens("term").alias("tokens"))
        .where(F.size("tokens") >= 2)
        .groupBy(
            F.array_join("tokens", " ").alias("phrase"),
            F.size("tokens").alias("n_tokens"),
        )
        .agg(F.count_distinct("request_id").alias("n_requests"))
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    phrases = LookupTable.of(
        requested_phrases, n_lengths=F.size(F.collect_set("n_tokens"))
    )
    candidates = _phrase_candidates(filter_labelled_tweets(tweets), phrases)
    # Duplicates of a tweet match at the same positions, so matches per position counts the copies.
    n_copies = (F.count("*") / F.count_distinct("position")).cast("bigint")
    match_counts = (
        phrases.join(candidates, ["phrase"])
        .groupBy("phrase_id", "tweet_id", "label")
        .agg(n_copies.alias("copies"))
        .groupBy("phrase_id")
        .agg(*sum_by_label(F.col("copies")))
    )
    results = phrases.entries.join(match_counts, "phrase_id", "left")
    return results.select("phrase", "n_requests", *POLAR_LABELS).fillna(0)


def _edit_keys(words: DataFrame, shortened: str, whole: str) -> DataFrame:
    """Explode ``word`` into join keys (``key``) that match words at edit distance one.

    Substitutions match on a key with the same position deleted. Insertions and deletions match when
    the shorter word's key prefixed with ``whole`` equals the longer word's key prefixed with
    ``shortened``. Only the first character of a repeated run is deleted, to avoid duplicate matches.
    """
    word, position = F.col("word"), F.col("position")
    deletion = F.concat(F.left(word, position - 1), F.substr(word, position + 1))
    starts_run = (position == 1) | (
        F.substr(word, position, F.lit(1)) != F.substr(word, position - 1, F.lit(1))
    )
    keys = F.array(
        F.concat(position.cast("string"), F.lit(":"), deletion),
        F.when(starts_run, F.concat(F.lit(shortened), deletion)),
        F.when(position == 1, F.concat(F.lit(whole), word)),
    )
    key = F.col("key")
    compact_key = F.when(
        F.octet_length(key) > _LONGEST_PLAIN_EDIT_KEY, F.sha2(key, 256)
    ).otherwise(key)
    return (
        words.withColumn("position", F.explode(F.sequence(F.lit(1), F.length(word))))
        .withColumn("key", F.explode(keys))
        .where(key.isNotNull())
        .withColumn("key", compact_key)
    )


def _filter_by_similar_length(words: DataFrame, others: DataFrame) -> DataFrame:
    """Keep words whose length is within one character of any word in ``others``."""
    length = F.length("word")
    lengths = others.select(
        F.explode(F.array(length - 1, length, length + 1)).alias("length")
    )
    with_length = words.withColumn("length", length)
    return join_lookup(with_length, lengths.distinct(), ["length"], "left_semi").drop(
        "length"
    )


def lookup_suggestions(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Suggest the most frequent indexed word at edit distance one for each unknown term.

    Known words are aggregated by edit key before the join, so a term joins one row per key and
    term-candidate pairs are never materialized. Both sides are shuffled as ids because long words
    generate many keys.
    """
    # Ids increase in rank order, so the best candidate has the minimum id.
    ranked = label_shares(index).orderBy(total_count().desc(), F.desc("total"), "word")
    known = pin(
        ranked.select("word", F.monotonically_increasing_id().alias("known_id"))
    )
    unknown = pin(
        normalize_requests(requests.select("request_id", "term"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count("*").alias("n_requests"))
        .join(known, "word", "left_anti")
        .withColumn("missed_id", F.monotonically_increasing_id())
    )
    candidates_by_key = (
        _edit_keys(_filter_by_similar_length(known, unknown), shortened="+", whole="-")
        .groupBy("key")
        .agg(F.count("*").alias("n_candidates"), F.min("known_id").alias("known_id"))
    )
    unknown_keys = _edit_keys(
        _filter_by_similar_length(unknown, known), shortened="-", whole="+"
    )
    best_matches = (
        unknown_keys.select("key", "missed_id")
        .join(candidates_by_key, "key")
        .groupBy("missed_id")
        .agg(
            F.sum("n_candidates").alias("n_candidates"),
            F.min("known_id").alias("known_id"),
        )
    )
    suggestions = best_matches.join(
        known.withColumnRenamed("word", "suggestion"), "known_id"
    )
    return (
        unknown.join(suggestions, "missed_id", "left")
        .select("word", "n_requests", "n_candidates", "suggestion")
        .fillna(0, "n_candidates")
    )


def _build_timeline(tweets: DataFrame, requests: DataFrame) -> DataFrame:
    """Union requests with their words' counts, by timestamp ``at`` and time bucket ``slice``."""
    ts = F.col("at")
    requests = requests.select(
        "request_id", "term", F.unix_micros("requested_at").alias("at")
    )
    tweets = tweets.withColumn("at", F.unix_micros("received_at"))
    requested = pin(normalize_requests(requests))

    # A skewed timestamp spans many buckets. Tweets use the first; requests are hashed across all.
    bucketize = make_quantile_bucketizer(
        tweets.select(ts).union(requested.select(ts)), "at"
    )
    first_bucket = bucketize(ts - 1)
    salted_bucket = first_bucket + F.pmod(
        F.hash("request_id"), bucketize(ts) - first_bucket + 1
    )

    occurrences = explode_words(
        filter_labelled_tweets(tweets).withColumn("slice", first_bucket)
    )
    return (
        join_lookup(
            occurrences, requested.select("word").distinct(), ["word"], "left_semi"
        )
        .groupBy("word", "slice", ts)
        .agg(*sum_by_label())
        .unionByName(
            requested.withColumn("slice", salted_bucket), allowMissingColumns=True
        )
        .fillna(0, POLAR_LABELS)
    )


def lookup_as_of(tweets: DataFrame, requests: DataFrame) -> DataFrame:
    """Return point-in-time polarity for each request, using only tweets received by then.

    Occurrences and requests form one timeline per word. Time is split into quantile buckets to
    spread a frequent word across many tasks. Each request gets the running total within its bucket
    plus the word's totals from earlier buckets.
    """
    timeline = pin(_build_timeline(tweets, requests))
    prior_window = Window.partitionBy("word").orderBy("slice")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_totals = (
        timeline.groupBy("word", "slice")
        .agg(*[F.sum(label).alias(label) for label in POLAR_LABELS])
        .withColumns({label: F.sum(label).over(prior_window) for label in POLAR_LABELS})
    )
    # Relies on nulls sorting first: prior totals have no timestamp, and counts have no request id.
    running_window = Window.partitionBy("word", "slice").orderBy("at", "request_id")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = [F.sum(label).over(running_window).alias(label) for label in POLAR_LABELS]
    return (
        timeline.unionByName(prior_totals, allowMissingColumns=True)
        .select("request_id", "word", *totals)
        .where(F.col("request_id").isNotNull())
        .withColumn("positive_pct", positive_percent())
    )
