"""Allow or block pages by URL: a few host and path rules take precedence over a block list of any size.

A blocked Bloom filter is built from the list's canonical URLs. Pages that the filter rules out, which is nearly
all of them, are never shuffled. The remaining candidates go through an exact hash join to remove false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.llm.bloom import BITS_PER_KEY, MAX_BYTES, BlockedBloomFilter
from gameshelf.llm.columns import to_valid_text, unpack_with_results
from gameshelf.operators.lookup import lookup_join
from gameshelf.sources.scratch import scratch_table

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid|ref)(?:=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule name shown in the output, such as ``example.org/shop/``."""
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the host, between the first ``://`` and the next ``/``, ``?`` or ``#``, and lowercase ASCII letters."""
    return F.translate(
        F.regexp_extract(to_valid_text(url), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path: everything after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(to_valid_text(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form shared by equivalent URLs, or null if the URL has no host.

    The scheme, user info, default port, leading ``www.``, fragment and tracking parameters are removed. Empty, ``.``
    and ``..`` path segments are resolved, and the remaining query parameters are sorted.
    """

    def resolve_segment(path: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), path)
            .when(segment == "..", F.regexp_replace(path, r"/[^/]*+\z", ""))
            .otherwise(F.concat(path, F.lit("/"), segment))
        )

    host = F.regexp_replace(
        url_host(url), r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = F.aggregate(F.split(url_path(url), "/"), F.lit(""), resolve_segment)
    params = F.split(F.regexp_extract(to_valid_text(url), _URL_PARTS_PATTERN, 3), "&")
    canonical_params = F.sort_array(
        F.filter(
            params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
        )
    )
    query = F.transform(
        canonical_params,
        lambda param, i: F.concat(F.when(i == 0, "?").otherwise("&"), param),
    )
    return F.when(host != "", F.concat_ws("", host, path, query))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    bits_per_url: int = BITS_PER_KEY,
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to each page, replacing columns of those names.

    ``listed`` is true if the page's canonical URL matches one in ``block_list``; both inputs must have ``url_col``.
    The longest matching rule sets the verdict, with ties broken by rule order. If no rule matches, ``rule`` is null
    and the page is blocked if and only if it is listed.

    A URL that is null or lacks ``://`` has an empty host and path and is never listed. Each input row produces one
    output row, even with duplicate pages or list entries. An empty list blocks nothing; empty input returns no rows.
    """
    blocked_urls = scratch_table(
        block_list.select(canonical_url(url_col).alias("canonical")).distinct()
    )
    bloom = BlockedBloomFilter.of(
        blocked_urls, "canonical", bits_per_url, max_filter_bytes
    )
    probed = bloom.probe(
        pages.select(
            F.struct("*").alias("doc"), canonical_url(url_col).alias("canonical")
        ),
        "canonical",
    )

    candidates = probed.filter("possible")
    confirmed_urls = (
        candidates.select("canonical")
        .distinct()
        .hint("shuffle_hash")
        .join(blocked_urls, "canonical")
    )
    checked_candidates = lookup_join(
        candidates,
        scratch_table(confirmed_urls.withColumn("listed", F.lit(True))),
        ["canonical"],
    )
    checked_pages = checked_candidates.unionByName(
        probed.filter(~F.col("possible")), allowMissingColumns=True
    )

    page_url = F.col("doc")[url_col]
    rule = _longest_matching_rule(rules)
    is_listed = F.col("listed").isNotNull()
    return unpack_with_results(
        checked_pages.withColumns(
            {"host": url_host(page_url), "path": url_path(page_url)}
        ),
        host=F.col("host"),
        path=F.col("path"),
        rule=rule["name"],
        listed=is_listed,
        verdict=F.coalesce(rule["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW)),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
