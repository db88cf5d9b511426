"""Integration tests for batch jobs on text files: output, overwrites, quarantine and recovery."""

import random
import re

import pyarrow.parquet as pq
import pytest

from tests import examples
from tests.awkward import BOM
from tests.plain_results import group_by_key, load_lines
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_lines_df,
    read_text,
    collect_sorted_rows,
    get_reference_sql,
    write_text,
)
from wordlean.jobs import corpora, exports, saved_counts, staged, word_index
from wordlean.operators import export_records
from wordlean.sources.batch_table import BatchTable


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


@pytest.fixture
def raw(tmp_path):
    return write_text(tmp_path / "raw.csv", examples.RAW)


def stored(path, *columns):
    return pq.read_table(path, columns=list(columns))


def test_clean_count_and_lookup_end_to_end(spark, tmp_path, raw, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cleaned_dir = tmp_path / "cleaned"
    counts_dir = tmp_path / "new/parents/counts"
    exports.clean_corpus(spark, raw, str(cleaned_dir))
    assert read_text(cleaned_dir) == examples.CLEANED

    write_text(counts_dir / "part-00099", ["Positive,stale,1"])
    report = corpora.word_counts(spark, str(cleaned_dir), str(counts_dir))
    assert len(list(counts_dir.glob("part-*"))) > 1
    assert read_text(counts_dir) == examples.COUNTS
    header = [f"Input: file:{cleaned_dir}", f"Output: file:{counts_dir}", "Preview:"]
    assert str(report).splitlines() == header + examples.COUNTS

    single_job_df = exports.raw_to_polarity(spark, raw)
    assert_rows(
        saved_counts.word_polarity(spark, str(counts_dir)),
        collect_sorted_rows(single_job_df),
    )


def test_preview_shows_first_rows_of_full_table(spark, tmp_path):
    text = " ".join(f"x{letter}" for letter in "abcdefghijklmnopqrstuvw")
    source = write_text(tmp_path / "in.txt", ["Negative bad bad", f"Positive {text}"])
    report = corpora.word_counts(spark, source, str(tmp_path / "out"))
    assert [row.word for row in report.preview] == text.split()[:20]


def test_word_counts_does_not_overwrite_input(spark, tmp_path):
    source = write_text(tmp_path / "in.csv", examples.CLEANED)
    with pytest.raises(ValueError, match="equals or contains"):
        corpora.word_counts(spark, source, str(tmp_path))
    assert (tmp_path / "in.csv").read_text().splitlines() == examples.CLEANED


def test_missing_input_preserves_existing_output(spark, tmp_path):
    write_text(tmp_path / "out/part-00099", ["kept"])
    for job in (exports.clean_corpus, corpora.word_counts, saved_counts.merge_counts):
        with pytest.raises(FileNotFoundError):
            job(spark, str(tmp_path / "missing.csv"), str(tmp_path / "out"))
    assert read_text(tmp_path / "out") == ["kept"]


def test_count_paths_resolve_from_args_then_env_then_defaults(monkeypatch):
    resolve = corpora.resolve_count_paths
    monkeypatch.delenv(corpora.SOURCE_ENV_VAR, raising=False)
    monkeypatch.setenv(corpora.OUTPUT_ENV_VAR, " ")
    assert resolve(None, None) == (
        corpora.DEFAULT_SOURCE,
        "output/cleaned_word_counts.csv",
    )
    monkeypatch.setenv(corpora.SOURCE_ENV_VAR, "data/march.v2.txt")
    assert resolve(" ", None) == (
        "data/march.v2.txt",
        "output/march.v2_word_counts.csv",
    )
    monkeypatch.setenv(corpora.OUTPUT_ENV_VAR, "there")
    assert resolve("in", None) == ("in", "there")
    assert resolve("in", "out") == ("in", "out")


def test_top_words_normalizes_labels(spark, raw):
    expected = [("positive", "best", 2, 1), ("positive", "love", 2, 2)]
    expected += [("negative", "lag", 2, 1), ("negative", "worst", 2, 2)]
    assert_rows(exports.raw_to_top_words(spark, raw, k=2), expected)


def test_lookup_skips_invalid_rows_and_matches_whole_words(spark, tmp_path):
    counts_path = write_text(tmp_path / "counts.csv", examples.DIRTY_COUNTS)
    terms = [
        " BEST ",
        "lag",
        "love",
        "signed",
        "tie",
        "best!",
        "meh",
        "zero",
        "bad",
        "",
        None,
    ]
    results = sorted(saved_counts.lookup_words(spark, counts_path, terms).collect())
    assert [tuple(row)[1:] for row in results[:5]] == [
        ("best", True, 350355, 211, "99.94", "0.06"),
        ("lag", True, 0, 4, "0.00", "100.00"),
        ("love", True, 5, 0, "100.00", "0.00"),
        ("signed", True, 1, 0, "100.00", "0.00"),
        ("tie", True, 1, 31, "3.12", "96.88"),
    ]
    assert {tuple(row)[2:] for row in results[5:]} == {(False, None, None, None, None)}


def test_saved_counts_sum_exactly_at_int64_limits(spark, tmp_path):
    int64_max = 2**63 - 1
    lines = [f"Positive,back,{n}" for n in (int64_max, int64_max, -int64_max, -5)]
    lines += [f"Positive,beyond,{int64_max}"] * 2 + [f"Negative,least,{-int64_max - 1}"]
    result_df = saved_counts.word_polarity(
        spark, write_text(tmp_path / "counts.csv", lines)
    )
    assert_rows(
        result_df.select("word", "total"),
        [("back", int64_max - 5), ("least", -int64_max - 1)],
    )


def test_merge_counts_round_trips_and_is_idempotent(spark, tmp_path):
    write_text(tmp_path / "in/a.csv", examples.DIRTY_COUNTS)
    write_text(
        tmp_path / "in/b.csv", ['Negative,"a, ""b""",2', ",,4", "positive,BEST,5"]
    )
    merged_df = saved_counts.merge_counts(
        spark, str(tmp_path / "in"), str(tmp_path / "once")
    )
    remerged_df = saved_counts.merge_counts(
        spark, str(tmp_path / "once"), str(tmp_path / "twice")
    )
    assert ("positive", "best", 350360, 2) in collect_sorted_rows(merged_df)
    assert_rows(
        remerged_df.drop("n_files"), collect_sorted_rows(merged_df.drop("n_files"))
    )


def test_invalid_count_lines_are_quarantined_unchanged(spark, tmp_path):
    source = write_text(
        tmp_path / "c.csv", ["sentiment,word,count", ' A ,"b,",+07', "a,b", ""]
    )
    saved_counts.validate_counts(
        spark, source, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert_rows(stored(tmp_path / "good", "sentiment", "word", "n"), [(" A ", "b,", 7)])
    assert_rows(
        stored(tmp_path / "bad", "file_name", "line_id", "line", "outcome"),
        [
            ("c.csv", 1, "sentiment,word,count", "bad_count"),
            ("c.csv", 3, "a,b", "field_count"),
            ("c.csv", 4, "", "field_count"),
        ],
    )


def test_single_file_rerun_overwrites_only_its_partition(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output = tmp_path / "out"
    write_text(tmp_path / "in/a.csv", examples.CLEANED)
    txt_path = write_text(tmp_path / "in/a.txt", ["Negative old"])
    corpora.word_counts_per_file(spark, str(tmp_path / "in"), str(output))
    assert read_text(output / "file_name=a.txt") == ["Negative,old,1"]
    for lines, expected in [
        (["Positive new new"], ["Positive,new,2"]),
        (["Positive the"], []),
    ]:
        write_text(tmp_path / "in/a.txt", lines)
        corpora.word_counts_per_file(spark, txt_path, str(output))
        assert read_text(output / "file_name=a.txt") == expected
        assert read_text(output / "file_name=a.csv") == examples.COUNTS


def test_csv_to_txt_preserves_word_counts(spark, tmp_path):
    source = write_text(tmp_path / "a.csv", examples.CLEANED)
    corpora.csv_to_txt(spark, source, str(tmp_path / "txt"))
    assert read_text(tmp_path / "txt/file_name=a.txt")[0] == "Positive Best game ever"
    assert (tmp_path / "a.csv").read_text().splitlines() == examples.CLEANED
    corpora.word_counts_per_file(spark, str(tmp_path / "txt"), str(tmp_path / "counts"))
    assert read_text(tmp_path / "counts/file_name=a.txt") == examples.COUNTS


def test_cleaning_audit_quarantines_all_uncounted_lines(spark, tmp_path, raw):
    summary_df = exports.cleaning_audit(spark, raw, str(tmp_path / "aside"))
    outcomes = {0: "header", 4: "blocked", 5: "blocked", 6: "blocked", 7: "unlabelled"}
    outcomes |= {10: "short", 13: "unlabelled"}
    assert_rows(
        stored(tmp_path / "aside", "file_name", "line", "outcome"),
        [
            ("raw.csv", examples.RAW[index], outcome)
            for index, outcome in outcomes.items()
        ],
    )
    assert sum(row.n_lines for row in summary_df.collect()) == len(examples.RAW)


def test_load_preserves_multiline_record_spanning_buckets(spark, tmp_path):
    body_lines = [f"line {index}" for index in range(300)]
    lines = [
        "stray",
        '1,"A, B",Neutral,"first',
        *body_lines,
        'say ""bye"""',
        '2,bad"topic,x,y',
        "more",
    ]
    source = write_text(tmp_path / "e.csv", [*lines, ",,,"])
    loaded_df = exports.load_export_table(
        spark, source, str(tmp_path / "t"), str(tmp_path / "q")
    )
    text = "\n".join(["first", *body_lines, 'say "bye"'])
    assert_rows(
        loaded_df,
        [(2, "e.csv", 1, "A, B", "Neutral", text), (306, "e.csv", *[None] * 4)],
    )
    assert_rows(
        stored(tmp_path / "q", "file_name", "line_id", "line"),
        [
            ("e.csv", 1, "stray"),
            ("e.csv", 304, '2,bad"topic,x,y'),
            ("e.csv", 305, "more"),
        ],
    )


def test_index_upsert_ingests_each_file_once(spark, tmp_path):
    seed_path = write_text(
        tmp_path / "saved.csv", ["Positive,good,10", "Negative,zero,0"]
    )
    args = (spark, str(tmp_path / "in"), str(tmp_path / "index"), seed_path)
    write_text(tmp_path / "in/a.csv", ["Positive,good fun"])
    word_index.upsert_word_index(*args)
    write_text(tmp_path / "in/b.txt", ["negative good lag"])
    expected = [("good", 11, 1), ("fun", 1, 0), ("lag", 0, 1), ("zero", 0, 0)]
    assert_rows(word_index.upsert_word_index(*args), expected)
    assert_rows(word_index.upsert_word_index(*args), expected)


def test_index_upsert_recovers_from_failure_between_commits(
    spark, tmp_path, monkeypatch
):
    first_path = write_text(tmp_path / "in/a.csv", ["Positive,good"])
    second_path = write_text(tmp_path / "in/b.csv", ["Negative,good"])
    index_dir = str(tmp_path / "index")
    original_commit = BatchTable.commit

    def fail_on_words_commit(table, batch_id, changes):
        if table.path.endswith("words"):
            raise SimulatedJobFailure
        original_commit(table, batch_id, changes)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(BatchTable, "commit", fail_on_words_commit)
        word_index.upsert_word_index(spark, first_path, index_dir)
    assert_rows(
        word_index.upsert_word_index(spark, second_path, index_dir), [("good", 0, 1)]
    )
    assert_rows(
        word_index.upsert_word_index(spark, str(tmp_path / "in"), index_dir),
        [("good", 1, 1)],
    )


def test_same_file_name_in_different_folders_does_not_collide(spark, tmp_path):
    source, index_dir, counts_dir = (
        str(tmp_path / name) for name in ("in", "index", "counts")
    )
    word_index.upsert_word_index(
        spark, write_text(tmp_path / "in/mar/a.csv", ["Positive,good"]), index_dir
    )
    april_path = write_text(tmp_path / "in/apr/a.csv", ["Negative,good"])
    for input_path in (april_path, source):
        assert_rows(
            word_index.upsert_word_index(spark, input_path, index_dir), [("good", 1, 1)]
        )
    assert_rows(pq.read_table(tmp_path / "index/words/snapshot-1"), [("good", 1, 1)])

    expected = [
        ("mar/a.csv", "Positive", "good", 1, 1),
        ("apr/a.csv", "Negative", "good", 1, 1),
    ]
    assert_rows(corpora.word_counts_per_file(spark, source, counts_dir), expected)
    assert_rows(
        corpora.word_counts_per_file(spark, april_path, counts_dir, root=source),
        expected[1:],
    )


def test_orphan_line_is_not_appended_to_record_in_another_folder(spark, tmp_path):
    write_text(tmp_path / "in/apr/a.csv", ["1,A,Positive,good"])
    write_text(tmp_path / "in/mar/a.csv", ["stray"])
    loaded_df = exports.load_export_table(
        spark, *(str(tmp_path / name) for name in ("in", "t", "q"))
    )
    assert_rows(loaded_df.select("file_name", "text"), [("apr/a.csv", "good")])
    assert_rows(stored(tmp_path / "q", "file_name", "line"), [("mar/a.csv", "stray")])


def test_per_line_validation_matches_whole_record_validation(spark):
    rng = random.Random(0)
    field_pattern = '("(?:[^"]|"")*"|[^,"]*),'

    def random_fragment():
        return "".join(rng.choices(['"', '"', ",", "a"], k=rng.randint(0, 3)))

    records = [
        [
            "1," + random_fragment(),
            *(rng.choice('a"') + random_fragment() for _ in range(n % 5)),
        ]
        for n in range(3000)
    ]
    expected = [
        bool(re.match(f"1,{field_pattern}{field_pattern}", "\n".join(lines)))
        for lines in records
        for _ in lines
    ]
    assigned_df = export_records.assign_records(make_lines_df(spark, sum(records, [])))
    assert_rows(
        assigned_df.select("line_id", "is_accepted"), enumerate(expected, start=1)
    )


def test_record_size_limit_applies_only_to_accepted_records(spark, tmp_path):
    def make_oversized_record(first_line):
        source = write_text(
            tmp_path / "e.csv", [first_line, *["Positive,1,A,text"] * 200_000]
        )
        return export_records.assign_records(exports.read_numbered_lines(spark, source))

    rejected_df = make_oversized_record('1,"never closed')
    assert export_records.get_rejected_lines(rejected_df).count() == 200_001
    assert export_records.parse_accepted_tweets(
        rejected_df, max_record_bytes=1000
    ).isEmpty()
    with pytest.raises(ValueError, match="line 1 of e.csv"):
        export_records.parse_accepted_tweets(
            make_oversized_record("1,A,Positive,text"), max_record_bytes=1000
        )


def test_mid_line_bom_invalidates_label_in_staged_and_single_job_runs(spark, tmp_path):
    raw_path = write_text(tmp_path / "raw.csv", [f"1,A,{BOM}Positive,good"])
    assert_rows(
        exports.clean_corpus(spark, raw_path, str(tmp_path / "out")),
        [(f"{BOM}Positive,good",)],
    )
    assert staged.staged_run(
        spark, raw_path, str(tmp_path / "stages"), ["good"]
    ).isEmpty()
    assert exports.raw_to_polarity(spark, raw_path).isEmpty()


def test_saved_index_keeps_non_polar_words_and_allows_totals_above_int64(
    spark, tmp_path
):
    lines = ["Neutral,meh,9", f"Positive,big,{2**62}", f"Negative,big,{2**62}"]
    counts_path = write_text(tmp_path / "counts.csv", lines)
    assert_rows(
        saved_counts.load_saved_index(spark, counts_path),
        [("meh", 0, 0), ("big", 2**62, 2**62)],
    )
    result_df = saved_counts.lookup_words(spark, counts_path, ["big"])
    assert_rows(result_df, [(1, "big", True, 2**62, 2**62, "50.00", "50.00")])


def test_main_jobs_match_reference_sql_on_sample_text_files(
    spark, sample_folder, tmp_path
):
    def write_as_text_files(table_name):
        for file_name, lines in group_by_key(
            load_lines(sample_folder, table_name)
        ).items():
            write_text(tmp_path / table_name / file_name, lines)
        return str(tmp_path / table_name)

    results = {
        "clean_corpus": exports.clean_corpus(
            spark, write_as_text_files("export_lines"), str(tmp_path / "a")
        ),
        "word_counts": corpora.word_counts(
            spark, write_as_text_files("corpus_lines"), str(tmp_path / "b")
        ).counts,
        "word_polarity": saved_counts.word_polarity(
            spark, write_as_text_files("count_lines")
        ),
        "raw_to_polarity": exports.raw_to_polarity(
            spark, str(tmp_path / "export_lines")
        ),
    }
    for query_name, result_df in results.items():
        assert_matches_sql(result_df, sample_folder, get_reference_sql(query_name))


def list_part_files(folder):
    return sorted(part.name for part in folder.glob("part-*"))


def test_staged_run_resumes_at_first_incomplete_stage(
    spark, tmp_path, raw, monkeypatch
):
    output = tmp_path / "stages"
    terms = ["Best", "unknown", "half"]

    def fail_after_partial_write(counts, path):
        write_text(output / "counts/part-00000", ["Positive,half,1"])
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(staged, "write_counts", fail_after_partial_write)
        staged.staged_run(spark, raw, str(output), terms)
    cleaned_files = list_part_files(output / "cleaned")

    assert_rows(
        staged.staged_run(spark, raw, str(output), terms), [(1, "best", 2, 1, 200 / 3)]
    )
    assert list_part_files(output / "cleaned") == cleaned_files
    assert read_text(output / "counts") == examples.COUNTS

    answer_files = list_part_files(output / "answers")
    staged.staged_run(spark, raw, str(output), terms)
    assert list_part_files(output / "answers") == answer_files


def test_stages_rerun_when_their_input_changes(spark, tmp_path, raw):
    output = tmp_path / "stages"
    staged.staged_run(spark, raw, str(output), ["best"])
    count_files = list_part_files(output / "counts")
    assert_rows(
        staged.staged_run(spark, raw, str(output), ["lag"]), [(1, "lag", 0, 2, 0.0)]
    )
    assert list_part_files(output / "counts") == count_files
    write_text(tmp_path / "raw.csv", ["1,A,Positive,lag"])
    assert_rows(
        staged.staged_run(spark, raw, str(output), ["lag"]), [(1, "lag", 1, 0, 100.0)]
    )
