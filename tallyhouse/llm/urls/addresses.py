"""URL parsing and allow/block rule matching."""

from __future__ import annotations

import string
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from tallyhouse.llm.common.columns import bind_once, null_to_empty

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes, under which anyone can register a domain.
COMPOUND_SUFFIXES = frozenset(
    "ac.jp ac.uk blogspot.com co.id co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx "
    "com.my com.sg com.tr com.tw edu.au edu.cn github.io gov.au gov.cn gov.uk ne.jp net.au net.cn or.jp org.au "
    "org.br org.cn org.uk".split()
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for a lowercase host and all its subdomains, limited to the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Return the URL path without the query or fragment, or an empty string if the URL has no ``://``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def normalize_host(host: Column) -> Column:
    """Strip the userinfo, port, trailing dot and leading ``www.``, none of which affect site ownership."""
    return regexp_replace(
        substring_index(host, "@", -1), r"^www\.|\.?(?::[0-9]*+)?\z", ""
    )


def extract_domain_parts(
    host: Column, compound_suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return a struct of the public `suffix` and registered `domain`. An IP address is a domain with no suffix."""
    label_counts = sorted(
        {suffix.count(".") + 1 for suffix in compound_suffixes}, reverse=True
    )
    suffix_cases = (
        when(substring_index(host, ".", -n).isin(sorted(compound_suffixes)), n)
        for n in label_counts
    )
    is_ip_address = host.rlike(r"^\[|^[0-9.]*\z")

    def build_domain_struct(n_suffix_labels: Column) -> Column:
        def get_last_labels(count: Column) -> Column:
            return call_function("substring_index", host, lit("."), -count)

        suffix = when(is_ip_address, "").otherwise(get_last_labels(n_suffix_labels))
        domain = when(is_ip_address, host).otherwise(
            get_last_labels(n_suffix_labels + 1)
        )
        return struct(suffix.alias("suffix"), domain.alias("domain"))

    return bind_once(coalesce(*suffix_cases, lit(1)), build_domain_struct)


def match_longest_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """Return a struct of the longest matching `rule` (host + path) and its `verdict`, or null. Block wins ties."""
    cases = []
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        cases.append(
            when(is_match, struct(lit(rule.host + rule.path), lit(rule.verdict)))
        )
    return coalesce(*cases, lit(None)).cast("struct<rule: string, verdict: string>")
