"""Test file readers and writers, path validation and batch tables."""

import gzip

import pytest
from pyspark.sql import functions as F

from tests.awkward import BOM, SMILE
from tests.support import assert_rows, make_df, make_lines_df, read_text, write_text
from wordlean.sources.batch_table import BatchTable, SnapshotTable
from wordlean.sources.lines import (
    read_lines,
    read_numbered_lines,
    write_lines,
    write_lines_per_file,
)
from wordlean.sources.paths import require_disjoint_paths
from wordlean.sources.tables import write_table

COUNTS_SCHEMA = "word string, n bigint"


def test_reads_physical_lines_regardless_of_quotes_and_line_endings(spark, tmp_path):
    source = tmp_path / f"my export+{SMILE}%.csv"
    source.write_bytes(f'{BOM}a,"b\r\nc"\n\n d\rlast'.encode())
    expected = [(source.name, line) for line in ['a,"b', 'c"', "", " d", "last"]]
    assert_rows(read_lines(spark, str(source)), expected)


def test_reads_directories_globs_and_compressed_files(spark, tmp_path):
    write_text(tmp_path / "a.csv", ["one"])
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"two\n"))
    assert_rows(
        read_lines(spark, str(tmp_path)), [("a.csv", "one"), ("b.csv.gz", "two")]
    )
    assert_rows(read_lines(spark, f"{tmp_path}/*.csv"), [("a.csv", "one")])


def test_part_file_directory_named_like_a_file_is_read_as_one_file(spark, tmp_path):
    parts = [
        "a b.csv/part-0",
        "a b.csv/part-1",
        "x/file_name=0%2F7/part-0",
        "x/part-2",
        "y.txt/z",
    ]
    for part in parts:
        write_text(tmp_path / part, ["line"])
    names = [row.file_name for row in read_lines(spark, str(tmp_path)).collect()]
    assert sorted(names) == ["a b.csv", "a b.csv", "x/0/7", "x/part-2", "y.txt/z"]


@pytest.mark.parametrize(
    ("path", "names"),
    [
        ("my in", ["apr/a.csv", "mar/a.csv"]),
        ("my in/*/a.csv", ["apr/a.csv", "mar/a.csv"]),
        ("my in/mar/a.csv", ["a.csv"]),
        ("my in/apr/a.csv/", ["a.csv"]),
    ],
)
def test_file_names_are_relative_to_input_path(spark, tmp_path, path, names):
    write_text(tmp_path / "my in/mar/a.csv", ["line"])
    write_text(tmp_path / "my in/apr/a.csv/part-0", ["line"])
    assert_rows(
        read_numbered_lines(spark, f"{tmp_path}/{path}"),
        [(1, n, "line") for n in names],
    )


@pytest.mark.parametrize("path", ["in/deep/_a.csv", "in/deep/*.csv", "in/*", "in"])
def test_hidden_input_file_raises(spark, tmp_path, path):
    write_text(tmp_path / "in/deep/_a.csv", ["line"])
    with pytest.raises(ValueError, match="rename .*_a.csv"):
        read_lines(spark, f"{tmp_path}/{path}")


def test_glob_characters_in_file_names_are_treated_literally(spark, tmp_path):
    write_text(tmp_path / "a1.csv", ["other"])
    lines_df = read_lines(spark, write_text(tmp_path / "a[1].csv", ["mine"]))
    assert_rows(lines_df, [("a[1].csv", "mine")])
    assert_rows(write_lines(lines_df, str(tmp_path / "out[1]")), [("mine",)])


def test_special_file_names_round_trip_through_partition_directories(spark, tmp_path):
    rows = [
        (name, "line") for name in ["", "..", "007", "a/b=c", f"{SMILE} 100%+*.csv"]
    ]
    write_lines_per_file(
        make_df(spark, rows, "file_name string, line string"), str(tmp_path)
    )
    assert_rows(read_lines(spark, str(tmp_path)), rows)


@pytest.mark.parametrize("name", ["missing.csv", "missing.parquet", "*.csv"])
def test_missing_input_raises(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="input not found"):
        read_lines(spark, f"{tmp_path}/{name}")


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "1")
    line_counts = {"a.csv": 1500, "b.csv": 400, "c.csv": 3}
    for name, count in line_counts.items():
        write_text(tmp_path / name, map(str, range(1, count + 1)))
    expected = [
        (i, name, str(i))
        for name, count in line_counts.items()
        for i in range(1, count + 1)
    ]
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert_rows(numbered_df, expected)
    assert_rows(numbered_df.where("line = '777'"), [(777, "a.csv", "777")])


def test_line_numbers_are_stable_when_scan_partitioning_changes(
    spark, tmp_path, configure
):
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.files.minPartitionNum", "4")
    numbered_df = read_numbered_lines(
        spark, write_text(tmp_path / "a.csv", map(str, range(1, 5001)))
    )
    configure("spark.sql.files.minPartitionNum", "7")
    assert_rows(numbered_df, [(i, "a.csv", str(i)) for i in range(1, 5001)])


@pytest.mark.parametrize("n_parts", [1, 4])
def test_lines_with_leading_bom_round_trip(spark, tmp_path, n_parts):
    lines = [f"{BOM}a", f"{BOM}{BOM}b", BOM, "c"]
    assert_rows(
        write_lines(make_lines_df(spark, lines).coalesce(n_parts), str(tmp_path)),
        zip(lines),
    )


def test_write_lines_overwrites_output_without_quoting(spark, tmp_path):
    lines = ['a,"b"', "", " #c\\ "]
    write_lines(make_lines_df(spark, ["old"]), str(tmp_path / "out"))
    write_lines(make_lines_df(spark, lines), str(tmp_path / "out"))
    assert read_text(tmp_path / "out") == lines


@pytest.mark.parametrize("write", [write_lines, write_table])
def test_overwrites_only_previous_output(spark, tmp_path, write):
    notes_path = write_text(tmp_path / "home/notes.txt", ["keep"])
    for name in ("home/part-00000", "lists/part-list.txt"):
        write_text(tmp_path / name, ["keep"])
    with pytest.raises(ValueError, match="other than earlier output"):
        write(make_lines_df(spark, ["new"]), str(tmp_path / "lists"))
    with pytest.raises(ValueError, match="other than earlier output"):
        write(make_lines_df(spark, ["new"]), str(tmp_path / "home"))
    assert_rows(read_lines(spark, notes_path), [("notes.txt", "keep")])

    single_file = write_text(tmp_path / "counts.csv", ["old"])
    assert_rows(
        write(make_lines_df(spark, ["new"]), single_file).select("line"), [("new",)]
    )


@pytest.mark.parametrize(
    "output", ["data/in.csv", "data", "data/", "data/../data", "link", "."]
)
def test_rejects_output_path_containing_input(spark, tmp_path, output):
    write_text(tmp_path / "data/in.csv", ["x"])
    (tmp_path / "link").symlink_to(tmp_path / "data")
    for source in (f"{tmp_path}/data/in.csv", f"file://{tmp_path}/d*/*.csv"):
        with pytest.raises(ValueError, match="equals or contains"):
            require_disjoint_paths(spark, source, f"{tmp_path}/{output}")


def test_allows_shared_prefix_but_rejects_nested_paths(spark, tmp_path):
    source = write_text(tmp_path / "data/in.csv", ["x"])
    require_disjoint_paths(spark, source, f"{tmp_path}/dat", f"{tmp_path}/data/in")
    with pytest.raises(ValueError, match="equals or contains"):
        require_disjoint_paths(spark, source, f"{tmp_path}/out", f"{tmp_path}/out/bad")
    with pytest.raises(ValueError, match="equals or contains"):
        require_disjoint_paths(spark, f"{tmp_path}/data", f"{tmp_path}/data/out")


def add_up(counts):
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def test_batches_are_merged_and_compacted(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    assert table.next_id() == 0
    assert table.read().isEmpty()
    for batch_id in range(10):
        table.commit(
            batch_id, make_df(spark, [("all", 1), (f"w{batch_id}", 2)], COUNTS_SCHEMA)
        )
        assert table.next_id() == batch_id + 1
    assert_rows(table.read(), [("all", 10), *[(f"w{index}", 2) for index in range(10)]])
    assert_rows(
        table.read(before=9), [("all", 9), *[(f"w{index}", 2) for index in range(9)]]
    )
    assert len(table.folders(before=10)) == 3
    assert len(table.folders(before=1_000_000)) < 30


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    table.commit(0, make_df(spark, [("a", 1)], COUNTS_SCHEMA))
    make_df(spark, [("a", 100)], COUNTS_SCHEMA).write.parquet(
        table.folders(before=2)[0]
    )
    assert_rows(table.read(), [("a", 1)])
    table.commit(table.next_id(), make_df(spark, [("a", 2)], COUNTS_SCHEMA))
    assert_rows(table.read(), [("a", 3)])


@pytest.mark.parametrize(("kind", "n_folders"), [(BatchTable, 9), (SnapshotTable, 2)])
def test_obsolete_batch_directories_are_deleted(spark, tmp_path, kind, n_folders):
    table = kind(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    for batch_id in range(18):
        table.commit(batch_id, make_df(spark, [("all", 1)], COUNTS_SCHEMA))
    assert_rows(table.read(), [("all", 18)])
    assert len(list(tmp_path.iterdir())) == n_folders


def test_single_old_id_does_not_trigger_full_scan(spark, tmp_path, configure):
    table = BatchTable(spark, str(tmp_path), "id bigint", sorted_by="id")
    table.commit(0, spark.range(1_000_000))
    configure("spark.sql.adaptive.enabled", "false")
    unseen_df = table.unseen(
        spark.range(999_990, 1_000_005).union(spark.range(3, 4)), before=1
    )
    assert sorted(row.id for row in unseen_df.collect()) == list(
        range(1_000_000, 1_000_005)
    )
    scan = unseen_df._jdf.queryExecution().executedPlan().collectLeaves().apply(1)
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() <= 50_000
    )
