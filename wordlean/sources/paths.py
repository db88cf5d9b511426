"""Path validation and marker file helpers for Hadoop-compatible file systems."""

from __future__ import annotations

import os
import re
from contextlib import closing

from pyspark.sql import SparkSession

_WRITER_OUTPUT_GLOB = (
    "{_SUCCESS,_temporary,_FINISHED_*,part-[0-9][0-9][0-9][0-9][0-9]*,.*.crc}"
)
_HIDDEN_DATA_GLOB = "{_,.[!_]}*.{csv,txt}{,.gz,.bz2}"
_GLOB_METACHAR_PATTERN = r"[\\{}\[\]*?]"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never observe a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, with local symlinks resolved."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    qualified = fs.makeQualified(hadoop_path).toString()
    scheme, _, rest = qualified.partition(":")
    return f"file:{os.path.realpath(rest)}" if scheme == "file" else qualified


def literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(_GLOB_METACHAR_PATTERN, r"\\\g<0>", path)


def as_glob(spark: SparkSession, path: str) -> str:
    """Escape ``path`` for Spark's readers if it exists, otherwise return it unchanged as a glob."""
    return literal(path) if exists(spark, path) else path


def get_input_root(spark: SparkSession, path: str) -> str:
    """Return the input root: the directory itself, a file's parent or a glob's base directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    qualified = fs.makeQualified(hadoop_path).toString()
    if fs.isDirectory(hadoop_path):
        return qualified
    prefix = (
        qualified
        if fs.exists(hadoop_path)
        else re.split(_GLOB_METACHAR_PATTERN, qualified)[0]
    )
    return prefix.rpartition("/")[0]


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the base names of paths matching a glob. Intended for small result sets."""
    return [match.getPath().getName() for match in _glob_status(spark, pattern)]


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` matches nothing, ``ValueError`` for a hidden file."""
    if not _glob_status(spark, as_glob(spark, path)):
        raise FileNotFoundError(f"input not found: {path}")
    if is_file(spark, path) and os.path.basename(path).startswith(("_", ".")):
        raise ValueError(
            f"Spark skips files whose name starts with _ or a dot; rename {path}"
        )


def require_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if the input contains hidden CSV or TXT files that Spark would skip."""
    pattern = as_glob(spark, path).rstrip("/")
    hidden = set(
        list_matching_names(
            spark, os.path.join(os.path.dirname(pattern), _HIDDEN_DATA_GLOB)
        )
    )
    hidden = hidden and hidden.intersection(list_matching_names(spark, pattern))
    while not hidden and _glob_status(spark, f"{pattern}/*"):
        hidden = list_matching_names(spark, f"{pattern}/{_HIDDEN_DATA_GLOB}")
        pattern = f"{pattern}/*"
    if hidden:
        raise ValueError(
            f"Spark skips files whose name starts with _ or a dot; rename {min(hidden)}"
        )


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if the directory contains anything other than previous job output."""
    all_entries, output_entries = (
        _glob_status(spark, f"{literal(path)}/{pattern}")
        for pattern in ("*", _WRITER_OUTPUT_GLOB)
    )
    if len(all_entries) > len(output_entries):
        raise ValueError(
            f"cannot write to {path}: it holds something other than earlier output"
        )


def require_disjoint_paths(spark: SparkSession, source: str, *outputs: str) -> None:
    """Reject outputs that would overwrite the input or each other, or later be read as input."""
    targets = [qualify_path(spark, output) for output in outputs]
    matches = _glob_status(spark, as_glob(spark, source))
    inputs = [qualify_path(spark, match.getPath().toString()) for match in matches]
    for index, target in enumerate(targets):
        for other in inputs + targets[:index]:
            parent, child = sorted([target, other], key=len)
            if f"{child}/".startswith(parent.rstrip("/") + "/"):
                raise ValueError(
                    f"paths must not overlap, but {parent} equals or contains {child}"
                )
