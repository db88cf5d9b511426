"""Streaming results are independent of arrival order and of where a run is interrupted."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import examples
from tests.support import (
    assert_matches_sql,
    assert_rows,
    load_tweets,
    plain_label,
    get_reference_sql,
    write_text,
)
from wordlean.jobs import streams
from wordlean.sources import batch_table
from wordlean.sources.lines import read_lines
from wordlean.streaming import cleaned_lines, hourly_sentiment, word_counts
from wordlean.streaming.runner import read_line_stream

JOBS = {
    "stream_clean_corpus": (streams.clean_corpus, "export_lines"),
    "stream_word_counts": (streams.count_words, "corpus_lines"),
    "stream_index_upsert": (streams.update_index, "tweet_feed"),
    "stream_lookup_answers": (streams.answer_lookups, "lookup_requests"),
    "stream_hourly_sentiment": (streams.count_hourly, "tweet_feed"),
    "stream_weekly_top_words": (streams.rank_weekly, "tweet_feed"),
}
# The table that each job commits last in a micro-batch.
LAST_WRITES = {
    "stream_word_counts": "counts",
    "stream_index_upsert": "words",
    "stream_lookup_answers": "answers",
    "stream_hourly_sentiment": "hours",
    "stream_weekly_top_words": "lists",
}


class MicroBatchFeeder:
    """Feeds a table to a streaming job as three shuffled micro-batches."""

    def __init__(self, spark, folder: str, job_name: str, tmp_dir: Path):
        self.job, table_name = JOBS[job_name]
        rows = pq.read_table(f"{folder}/{table_name}.parquet")
        shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
        self.parts = [rows.take(shuffled_indices[start::3]) for start in range(3)]
        self.source = tmp_dir / "arrivals.parquet"
        self.output = tmp_dir / "output"
        self.source.mkdir()
        self.arguments = {
            "spark": spark,
            "source": str(self.source),
            "output": str(self.output),
        }
        if self.job is streams.answer_lookups:
            self.arguments["counts"] = f"{folder}/count_lines.parquet"

    def deliver(self):
        pq.write_table(self.parts.pop(), self.source / f"{len(self.parts)}.parquet")

    def run(self):
        return self.job(**self.arguments, files_per_batch=1)


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent(spark, awkward_folder, tmp_path, name):
    feeder = MicroBatchFeeder(spark, awkward_folder, name, tmp_path)
    feeder.deliver()
    feeder.deliver()
    feeder.run()
    # Delete the second batch's commit log entry so that Spark replays it.
    for commit_file in ("1", ".1.crc"):
        (feeder.output / "checkpoint/commits" / commit_file).unlink()
    feeder.deliver()
    assert_matches_sql(feeder.run(), awkward_folder, get_reference_sql(name))


@pytest.mark.parametrize("name", LAST_WRITES)
def test_recovers_from_mid_batch_failure(
    spark, awkward_folder, tmp_path, monkeypatch, name
):
    feeder = MicroBatchFeeder(spark, awkward_folder, name, tmp_path)
    original_touch = batch_table.touch

    def fail_before_final_commit(session, path):
        if f"/{LAST_WRITES[name]}/" in path and path.endswith("_COMMITTED_1"):
            raise OSError("made-up failure")
        original_touch(session, path)

    for _ in range(3):
        feeder.deliver()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(batch_table, "touch", fail_before_final_commit)
        feeder.run()
    assert_matches_sql(feeder.run(), awkward_folder, get_reference_sql(name))


def test_rejects_output_path_inside_source(spark, tmp_path):
    with pytest.raises(ValueError, match="equals or contains"):
        streams.clean_corpus(spark, str(tmp_path), str(tmp_path / "cleaned"))


def test_undated_and_late_rows_are_quarantined_unchanged(
    spark, awkward_folder, tmp_path
):
    streams.count_hourly(spark, f"{awkward_folder}/tweet_feed.parquet", str(tmp_path))
    expected = [
        tweet
        for tweet in load_tweets(awkward_folder)
        if plain_label(tweet) in ("positive", "negative")
        and (
            tweet.posted_at is None
            or tweet.received_at - tweet.posted_at > timedelta(hours=24)
        )
    ]
    quarantined = hourly_sentiment.read_quarantined_rows(spark, str(tmp_path))
    assert_rows(quarantined.select(*expected[0]._fields), expected)


def test_word_count_stream_reads_cleaning_stream_output(spark, tmp_path):
    write_text(tmp_path / "exports/first.csv", examples.RAW)
    cleaned = str(tmp_path / "cleaned")
    streams.clean_corpus(spark, str(tmp_path / "exports"), cleaned)
    counts = streams.count_words(
        spark, cleaned_lines.table_path(cleaned), str(tmp_path / "counts")
    )
    assert sorted(",".join(map(str, row)) for row in counts.collect()) == sorted(
        examples.COUNTS
    )


@pytest.mark.parametrize("source", ["in", "in/a[1].csv"])
def test_stream_and_batch_read_same_files(spark, tmp_path, source):
    for name in ("a[1].csv", "cleaned.csv/part-00000", "x/file_name=b/part-00000"):
        write_text(tmp_path / "in" / name, ["1,A,Positive,good"])
    cleaned = streams.clean_corpus(spark, str(tmp_path / source), str(tmp_path / "out"))
    names = [
        row.file_name for row in read_lines(spark, str(tmp_path / source)).collect()
    ]
    assert_rows(cleaned.drop("line_id"), [(name, "Positive,good") for name in names])


def test_running_count_is_published_after_each_batch(spark, tmp_path):
    source = tmp_path / "inbox"
    output = str(tmp_path / "counts")
    source.mkdir()
    query = word_counts.start(
        read_line_stream(spark, str(source)), output, "100 milliseconds"
    )
    try:
        for total in (1, 2):
            Path(write_text(tmp_path / "next", ["Positive good"])).rename(
                source / f"{total}.txt"
            )
            query.processAllAvailable()
            assert_rows(word_counts.read(spark, output), [("Positive", "good", total)])
    finally:
        query.stop()
