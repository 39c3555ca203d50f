"""URL allow/block rules, with blocks propagated to a page's aliases through redirects and canonical links.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import typed_literal, case_when
from siftmill.llm.components import connected_components
from siftmill.llm.joins import salted_join, join_skewed_keys
from siftmill.runtime import collect_bounded, materialize

ALLOW, BLOCK = "allow", "block"
# Limit on the number of distinct label counts among rule hosts. A domain name has at most 127 labels.
MAX_HOST_DEPTHS = 1000

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking query parameters and www/mobile host prefixes, neither of which identifies a different page.
TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_[a-z]+|ref|gclid|fbclid)="
HOST_PREFIX_PATTERN = r"\A(?:www|m)\."
DEFAULT_DOCUMENT_PATTERN = r"/(?:index\.html?)?\z"

COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
LINK_OR_META_PATTERN = r"(?i)<(?:link|meta)\s[^<>]*+>"
CANONICAL_URL_PATTERN = r"""(?is)\A<link(?=.*?\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s>]+)"""
META_REFRESH_URL_PATTERN = r"""(?is)\A<meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?\s*([^"'\s>]+)"""


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def create_rules_df(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that ``apply_url_rules`` expects."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is '{ALLOW}' or '{BLOCK}'.")
    rules_array = typed_literal(
        [rule._asdict() for rule in rules],
        "array<struct<verdict string, host string, path string>>",
    )
    return spark.range(1).select(F.inline(rules_array))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _parse_url(url: Column) -> Column:
    """Parse a URL into a (host, path, query) struct. Scheme and fragment are dropped as they do not identify a page."""
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return F.struct(
        _ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")
    )


def _canonicalize_url(parsed_url: Column) -> Column:
    """Strip the www/mobile host prefix, default document, trailing slash and tracking parameters from a parsed URL."""
    query_params = F.filter(
        F.split(parsed_url["query"], "&"),
        lambda param: ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    return F.struct(
        F.regexp_replace(parsed_url["host"], HOST_PREFIX_PATTERN, "").alias("host"),
        F.regexp_replace(parsed_url["path"], DEFAULT_DOCUMENT_PATTERN, "").alias(
            "path"
        ),
        F.array_join(query_params, "&").alias("query"),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return case_when(
            [(segment == "..", parent), (segment == ".", acc)],
            F.array_append(acc, segment),
        )

    resolved = F.array_join(
        F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), apply_segment),
        "/",
    )
    return F.when(path.contains("/."), resolved).otherwise(path)


def _resolve_url(target: Column, base: Column) -> Column:
    """Resolve a link against the parsed ``base`` URL. The result has an empty host if the link is not a web URL."""
    origin = F.concat(F.lit("://"), base["host"])
    base_dir = F.regexp_extract(base["path"], r"(?s)\A(.*)/", 1)
    absolute_url = case_when(
        [
            (target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target),
            (target.startswith("//"), F.concat(F.lit(":"), target)),
            (target.startswith("/"), F.concat(origin, target)),
            (target.startswith("?"), F.concat(origin, base["path"], target)),
            (target.startswith("#"), F.lit("")),
        ],
        F.concat(origin, base_dir, F.lit("/"), target),
    )
    return _parse_url(absolute_url)


def _extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return edges (a, b) from each page to the targets of its canonical links and meta refreshes."""
    tags = F.regexp_extract_all(
        F.regexp_replace("html", COMMENT_OR_SCRIPT_PATTERN, ""),
        F.lit(LINK_OR_META_PATTERN),
        0,
    )
    target = F.concat(
        F.regexp_extract("tag", CANONICAL_URL_PATTERN, 1),
        F.regexp_extract("tag", META_REFRESH_URL_PATTERN, 1),
    )
    return (
        pages.select(_parse_url(F.col("url")).alias("a"), "html")
        .select("a", F.explode(tags).alias("tag"))
        .select("a", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("target"))
        .where(F.col("target") != "")
        .select("a", _resolve_url(F.col("target"), F.col("a")).alias("b"))
        .withColumn(
            "b", F.col("b").withField("path", _remove_dot_segments(F.col("b.path")))
        )
    )


def _build_alias_links(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Return edges between URLs with the same content, from HTML tags, recorded redirects and URL canonicalization."""
    explicit_links = _extract_declared_links(pages)
    if redirects is not None:
        endpoints = (
            _parse_url(F.col("url")).alias("a"),
            _parse_url(F.col("target")).alias("b"),
        )
        explicit_links = explicit_links.unionByName(redirects.select(*endpoints))
    explicit_links = materialize(explicit_links)
    endpoints = explicit_links.select(F.explode(F.array("a", "b")).alias("a"))
    implicit_links = endpoints.union(pages.select(_parse_url(F.col("url")))).select(
        "a", _canonicalize_url(F.col("a")).alias("b")
    )
    return explicit_links.unionByName(implicit_links).where(
        (F.col("a.host") != "") & (F.col("b.host") != "")
    )


def _with_longest_matching_rule(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each URL's longest matching rule as ``rule`` and its verdict as ``ruled``.

    URLs are joined on host suffix, for each label count found among the rule hosts, and then on path prefix, for each
    path length found among the matched domain's rules. A domain's rules are never collected into one row, so a
    blocklist can contain millions of paths for a single host.
    """
    valid_rules = rules.select(
        "verdict", _ascii_lower("host").alias("domain"), "path"
    ).dropna()
    path = F.col("node.path")
    depths = collect_bounded(
        valid_rules.select(F.size(F.split("domain", r"\."))).distinct(),
        MAX_HOST_DEPTHS,
        "host depths",
    )
    suffixes = (F.substring_index("node.host", ".", -depth) for (depth,) in depths)
    domains = F.array_distinct(F.array(*suffixes).cast("array<string>"))
    path_lengths = valid_rules.groupBy("domain").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    verdict = F.max_by("verdict", F.col("verdict") == ALLOW).alias("ruled")
    scope_verdicts = valid_rules.groupBy(F.struct("domain", "path").alias("scope")).agg(
        verdict
    )
    domain_matches = join_skewed_keys(
        nodes.select("node", F.explode(domains).alias("domain")),
        path_lengths,
        "domain",
        "node",
    )
    prefixes = domain_matches.withColumn("length", F.explode("lengths")).where(
        F.col("length") <= F.length(path)
    )
    candidates = prefixes.select(
        "node", F.struct("domain", F.left(path, "length").alias("path")).alias("scope")
    )
    rule_name = F.concat("scope.domain", "scope.path")
    priority = F.struct(
        F.length(rule_name), F.col("ruled") == ALLOW, rule_name.alias("rule"), "ruled"
    )
    longest_matches = (
        join_skewed_keys(candidates, scope_verdicts, "scope", "node")
        .groupBy("node")
        .agg(F.max(priority).alias("longest"))
    )
    return nodes.join(longest_matches, "node", "left").select(
        *nodes.columns, "longest.rule", "longest.ruled"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``blocked_by`` and ``n_aliases``.

    ``pages`` has page_id, url and html; ``rules`` has verdict, host and path; the optional ``redirects`` from the crawl
    has url and target. The longest matching rule determines a URL's verdict, and allow wins ties. A URL with no
    matching rule is blocked if redirects and canonical links, in either direction, connect it to a blocked URL,
    crawled or not; ``blocked_by`` then holds that URL's rule. An explicitly allowed URL stays allowed.

    The host runs from the first '://' to '/', '?' or '#', with A-Z lowercased, and the path continues to '?' or '#'. A
    null URL, or one without '://', has an empty host and path, has no aliases and is allowed. Null HTML yields no
    links, and a rule with a null field matches nothing. URLs and pages are never truncated. Duplicate rows are
    preserved, extra columns are ignored, and empty input gives empty output.
    """
    parsed_pages = pages.select("page_id", _parse_url(F.col("url")).alias("node"))
    page_counts = parsed_pages.groupBy("node").agg(F.count("*").alias("pages"))
    nodes = page_counts.join(
        connected_components(_build_alias_links(pages, redirects)), "node", "full"
    )
    nodes_with_rules = materialize(
        _with_longest_matching_rule(
            materialize(nodes.withColumn("root", F.coalesce("root", "node"))), rules
        )
    )
    blocking_rule = F.min(F.when(F.col("ruled") == BLOCK, F.col("rule"))).alias(
        "blocking"
    )
    components = materialize(
        nodes_with_rules.groupBy("root").agg(F.count("*").alias("size"), blocking_rule)
    )
    inherited_block = F.when(F.col("ruled").isNull(), F.col("blocking"))
    url_verdicts = salted_join(
        nodes_with_rules.where(F.col("pages") > 0), components, "root", "node"
    ).select(
        *("node", "rule"),
        F.coalesce(
            "ruled", F.when(inherited_block.isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        inherited_block.alias("blocked_by"),
        (F.col("size") - 1).alias("n_aliases"),
        F.col("pages").alias("size"),
    )
    page_verdicts = salted_join(
        parsed_pages, materialize(url_verdicts), "node", "page_id"
    )
    return page_verdicts.select(
        "page_id",
        "node.host",
        "node.path",
        "rule",
        "verdict",
        "blocked_by",
        "n_aliases",
    )
