"""URL filtering with a small set of host and path rules and a blocklist of any size.

Blocklist URLs are canonicalized and inserted into a blocked Bloom filter. The filter rules out
nearly all pages, and those are never shuffled. Candidate matches go through an exact hash join
with the blocklist to remove false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.llm.bloom import BlockedBloomFilter
from wordlean.llm.columns import ascii_lower, case_when, null_to_empty
from wordlean.llm.frames import unique_column_name
from wordlean.session import store

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Campaign and click tracking parameters, which do not identify the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|\z)"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased authority, from the first ``://`` to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(token: Column) -> Column:
        hex_code = F.substring(token, 2, 2)
        suffix = F.substr(token, F.lit(4))
        return (
            F.when(
                token.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(hex_code).cast("string"), suffix),
            )
            .when(
                token.rlike(r"^%\p{XDigit}{2}"),
                F.concat(F.lit("%"), F.upper(hex_code), suffix),
            )
            .otherwise(token)
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), "")


def _resolve_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(stack, segment))

    segments = F.filter(
        F.split(_normalize_percent_encoding(path), "/"),
        lambda segment: ~segment.isin("", "."),
    )
    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    return F.array_join(
        F.when(F.array_contains(segments, ".."), resolved).otherwise(segments), "/"
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, userinfo, default port, ``www.``, fragment, tracking parameters and extra
    slashes. Decodes unreserved characters, resolves dot segments and sorts the query parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    params = F.split(
        _normalize_percent_encoding(F.regexp_extract(url, _URL_PARTS_PATTERN, 3)), "&"
    )
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(non_tracking_params), "&"), F.lit(""))
    base_url = F.concat(host, F.lit("/"), _resolve_dot_segments(url_path(url)))
    return F.when(host != "", F.concat_ws("?", base_url, query))


def flag_blocklisted_urls(
    pages: DataFrame, blocklist: DataFrame, bits_per_url: float = 16
) -> DataFrame:
    """Add ``canonical_url`` and ``listed``, true if it matches a canonicalized blocklist ``url``."""
    entry_col = unique_column_name(pages, "entry")
    entries = store(
        blocklist.select(canonical_url(F.col("url")).alias(entry_col)).distinct()
    ).dropna()
    bloom = BlockedBloomFilter.of(entries, F.xxhash64(entry_col), bits_per_url)
    # explode blocks predicate pushdown, so the URL is canonicalized once instead of once per bit.
    canonicalized = pages.withColumn(
        "canonical_url", F.explode(F.array(canonical_url(F.col("url"))))
    )
    probed = bloom.probe(canonicalized, F.xxhash64("canonical_url"), "listed")
    verified = (
        probed.where("listed")
        .join(
            entries.hint("shuffle_hash"),
            F.col("canonical_url") == F.col(entry_col),
            "left",
        )
        .withColumn("listed", F.col(entry_col).isNotNull())
        .drop(entry_col)
    )
    return probed.where("NOT listed").union(verified)


def apply_url_rules(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Add ``host, path, canonical_url, listed, rule, verdict`` to a table with a ``url`` column.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches,
    ``rule`` is null and the page is blocked only if it is blocklisted. A null URL, or one without
    ``://``, has an empty host and path and is allowed. Duplicate pages are preserved. Duplicate,
    null and malformed blocklist entries have no effect, and an empty blocklist blocks nothing.
    There is no limit on URL length.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    decision_cols = {
        "rule": case_when(
            [(condition, rule.name) for condition, rule in rule_conditions],
            F.lit(None).cast("string"),
        ),
        "verdict": case_when(
            [(condition, rule.verdict) for condition, rule in rule_conditions],
            blocklist_verdict,
        ),
    }
    return (
        flag_blocklisted_urls(pages, blocklist, bits_per_url)
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
        .withColumns(decision_cols)
    )
