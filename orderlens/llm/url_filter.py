"""Allow or block pages by URL, using only DataFrame functions and without joining the pages to any list.

A URL can match only a few list entries: its host or a parent domain, optionally followed by a path prefix.
The candidate keys of all pages form the universe of a Bloom filter cascade, which gives exact membership tests.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode_outer,
    flatten,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from orderlens.llm.bloom_cascade import build_cascade
from orderlens.llm.expressions import let
from orderlens.llm.rows import with_struct_fields

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, blocked_domains: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` columns based on each page's ``url``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match determines the verdict, and block
    wins ties. If no rule matches, ``rule`` is null and the page is blocked if it is ``listed``, meaning that its
    host (without userinfo, port and trailing dot) is a ``domain`` in ``blocked_domains`` or a subdomain of one.

    Host matching is ASCII case-insensitive; path matching is case-sensitive. A null URL, or one without ``://``,
    gets an empty host and path and is allowed. A null rule path is treated as empty; entries with any other null
    are ignored. Duplicate pages get the same verdict, and existing columns with the output names are overwritten.
    URL length is not limited. Empty lists allow every page, and empty input produces an empty result.
    The result is exact as long as ``pages`` does not change between this call and evaluation of the result.
    """
    rules = rules.select(
        "verdict",
        _ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    domains = blocked_domains.select(lit("domain"), _ascii_lower("domain"), lit(""))
    entries = rules.union(domains).filter(col("host") != "")
    # Limit the candidate keys: those with more host labels or any other path length cannot match an entry.
    max_labels, path_lengths = entries.agg(
        F.max(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    max_labels, path_lengths = max_labels or 1, sorted(path_lengths) or [0]

    def build_rule_candidates(url_parts: Column) -> Column:
        return _candidate_rules(
            url_parts["host"], url_parts["path"], max_labels, path_lengths
        )

    def build_domain_keys(url_parts: Column) -> Column:
        hostname = regexp_replace(
            substring_index(url_parts["host"], "@", -1), r"\.?(:[0-9]*)?\z", ""
        )
        return transform(
            _parent_domains(hostname, max_labels),
            lambda domain: _build_lookup_key(lit("domain"), domain),
        )

    def build_all_keys(url_parts: Column) -> Column:
        return concat(
            build_rule_candidates(url_parts)["key"], build_domain_keys(url_parts)
        )

    cascade = build_cascade(
        entries.select(
            _build_lookup_key(col("verdict"), concat("host", "path")).alias("key")
        ),
        pages.select(explode_outer(let(_parse_url(), build_all_keys)).alias("key")),
    )

    def find_matches(url_parts: Column) -> Column:
        best_rule = array_max(
            F.filter(
                build_rule_candidates(url_parts),
                lambda rule: cascade.contains(rule["key"]),
            )
        )
        is_listed = exists(
            build_domain_keys(url_parts), lambda key: cascade.contains(key)
        )
        return url_parts.withField("winner", best_rule).withField("listed", is_listed)

    def resolve_verdict(matches: Column) -> Column:
        verdict = coalesce(
            matches["winner"]["verdict"],
            when(matches["listed"], BLOCK).otherwise(ALLOW),
        )
        columns = {
            "host": matches["host"],
            "path": matches["path"],
            "rule": matches["winner"]["rule"],
        }
        columns |= {"listed": matches["listed"], "verdict": verdict}
        return struct(*(value.alias(name) for name, value in columns.items()))

    return with_struct_fields(
        pages, let(let(_parse_url(), find_matches), resolve_verdict)
    )


def _ascii_lower(host: Column | str) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _parse_url() -> Column:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _build_lookup_key(entry_type: Column, entry: Column) -> Column:
    return concat(entry_type, lit(" "), entry)


def _parent_domains(host: Column, max_labels: int) -> Column:
    return array_distinct(
        array(
            *(
                substring_index(host, ".", -label_count)
                for label_count in range(1, max_labels + 1)
            )
        )
    )


def _candidate_rules(
    host: Column, path: Column, max_labels: int, path_lengths: Sequence[int]
) -> Column:
    """Return every rule that could match the host and path, as structs that sort by precedence."""

    def expand_verdicts(rule: Column) -> Column:
        return transform(
            array(lit(ALLOW), lit(BLOCK)),
            lambda verdict: struct(
                F.length(rule).alias("length"),
                verdict.alias("verdict"),
                rule.alias("rule"),
                _build_lookup_key(verdict, rule).alias("key"),
            ),
        )

    def build_rules_for_domain(domain: Column) -> Column:
        prefix_lengths = F.filter(
            lit(list(path_lengths)), lambda length: length <= F.length(path)
        )
        rules = transform(
            prefix_lengths, lambda length: concat(domain, left(path, length))
        )
        return flatten(transform(rules, expand_verdicts))

    return flatten(transform(_parent_domains(host, max_labels), build_rules_for_domain))
