"""Redirect-aware URL filtering with allow and block rules, using only DataFrame operations.

URLs connected by redirects or canonical links are aliases of the same page. They form a connected
component, and a rule that matches one URL propagates to the others.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.arrays import bind
from plaudit.llm.components import connected_components
from plaudit.llm.steps import ascii_lower, self_contained, unique_column_name
from plaudit.operators.skew import SaltedJoin, join_lookup
from plaudit.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters used only to track the traffic source.
_TRACKING_PARAM = r"\A(?:utm_[a-z]+|gclid|fbclid)=|\A\z"
# Browsers ignore tags inside these parts of a page.
_INERT_HTML = r"(?is)<!--.*?(?:-->|\z)|<(script|noscript|template|textarea)[\s>].*?(?:</\1\s*>|\z)"
_CANONICAL_TAG = r"""(?i)<link\s[^<>]*?(?<![\w-])rel\s*=\s*["']?canonical\b[^<>]*>"""
_BASE_TAG = r"(?i)<base\s[^<>]*?(?<![\w-])href\s*=[^<>]*>"
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TAG = r"""(?i)<meta\s[^<>]*?(?<![\w-])http-equiv\s*=\s*["']?refresh\b[^<>]*>"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return bind(_extract_url_part(url, 1), ascii_lower)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL for comparison, returning null if it has no host.

    Strips the scheme, ``www.``, default port, trailing slashes, tracking parameters and fragment.
    """
    host = F.regexp_replace(url_host(url), r"\Awww\.|:(?:80|443)\z", "")
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM),
    )
    path = F.rtrim(url_path(url), F.lit("/"))
    return F.concat(
        F.nullif(host, F.lit("")), path, F.lit("?"), F.array_join(query_params, "&")
    )


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL."""
    scheme = F.regexp_extract(base, r"\A[^:/?#]*:", 0)
    origin = F.regexp_extract(base, r"\A[^/?#]*//[^/?#]*", 0)
    directory = F.regexp_extract(url_path(base), r"(?s)\A/(.*/)", 1)
    prefix = (
        F.when(href.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(href.startswith("//"), scheme)
        .when(href.startswith("/"), origin)
        .when(href.startswith("?"), F.concat(origin, url_path(base)))
        .when(href.startswith("#"), F.substring_index(base, "#", 1))
        .otherwise(F.concat(origin, F.lit("/"), directory))
    )
    return bind(F.concat(prefix, href), _remove_dot_segments)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and ``target`` from each page's first canonical link and meta refresh tag.

    Targets are resolved against the page's ``<base>``, if present. Tags that browsers ignore are
    skipped; otherwise a refresh inside ``<noscript>`` would alias a whole site to one notice page.
    """

    def extract_target(tag_pattern: str, attribute_pattern: str) -> Column:
        return F.regexp_extract(
            F.regexp_extract("html", tag_pattern, 0), attribute_pattern, 1
        )

    url = F.col("url")
    html = F.col("html")
    base = F.col("base")
    targets = F.array(
        extract_target(_CANONICAL_TAG, _HREF),
        extract_target(_REFRESH_TAG, _REFRESH_TARGET),
    )
    return (
        pages.filter(html.rlike(_CANONICAL_TAG) | html.rlike(_REFRESH_TAG))
        .select(url, F.regexp_replace(html, _INERT_HTML, "").alias("html"))
        .select(
            url,
            extract_target(_BASE_TAG, _HREF),
            F.explode(F.array_remove(targets, "")),
        )
        .toDF("url", "base", "href")
        .withColumn("base", F.when(base == "", url).otherwise(resolve_url(url, base)))
        .select(url, resolve_url(base, F.replace("href", F.lit("&amp;"), F.lit("&"))))
        .toDF("source", "target")
    )


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with ``page_id``, ``url``, ``html``.

    A rule matches its host and all subdomains by path prefix. The longest matching rule applies,
    with ties going to the allow rule. A page with no direct match is blocked if one of its aliases
    is blocked and none is allowed by a rule; ``alias_rule`` holds the inherited block or allow rule.
    Aliases come from the pages' HTML tags and from ``redirects``, which has ``source`` and
    ``target`` columns. They do not have to appear in ``pages``.

    A URL that is null or has no host is allowed and never treated as an alias. A null rule path is
    treated as empty, and rules without a host or a valid verdict are ignored. Duplicate rows get the
    same verdict. Empty input yields empty output. Other columns are preserved unless an output
    column has the same name.
    """
    verdicts = _resolve_verdicts(pages.select("url", "html"), rules, redirects)
    join_key = unique_column_name(pages, "_url")
    result_col = unique_column_name(pages, "_found")
    keyed_pages = pages.select(
        F.struct("*").alias("page"), F.col("url").alias(join_key)
    )
    joined = SaltedJoin(keyed_pages, join_key, spread_by=["page.page_id"]).join(
        verdicts.select(F.col("url").alias(join_key), F.struct("*").alias(result_col))
    )
    columns = {
        "host": url_host(F.col("url")),
        "path": url_path(F.col("url")),
        "rule": F.col(result_col)["rule"],
        "verdict": F.coalesce(F.col(result_col)["verdict"], F.lit(ALLOW)),
        "alias_rule": F.col(result_col)["alias_rule"],
    }
    return joined.select("page.*", result_col).withColumns(columns).drop(result_col)


@self_contained
def _resolve_verdicts(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None
) -> DataFrame:
    """Return one row per ``url`` that matches a rule, either directly or through an alias."""
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = materialize(links)
    urls = pages.select("url").union(
        links.select(F.explode(F.array("source", "target")))
    )
    urls = materialize(
        urls.distinct().withColumn("node", normalize_url(F.col("url"))).dropna()
    )

    edge_cols = normalize_url(F.col("source")).alias("a"), normalize_url(
        F.col("target")
    ).alias("b")
    components = connected_components(links.select(*edge_cols))
    members = materialize(
        SaltedJoin(urls, "node", spread_by=["url"])
        .join(components)
        .select("url", F.coalesce("component", "node").alias("component"))
        .join(_match_direct_rules(urls, rules), "url", "left")
    )
    # "allow" sorts before "block", so it takes precedence.
    component_rules = (
        members.dropna().groupBy("component").agg(F.min("own").alias("shared"))
    )
    return (
        SaltedJoin(members, "component", spread_by=["url"])
        .join(component_rules, "inner")
        .select(
            "url",
            "own.rule",
            F.coalesce("own.verdict", "shared.verdict").alias("verdict"),
            F.when(F.col("own").isNull(), F.col("shared.rule")).alias("alias_rule"),
        )
    )


def _match_direct_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched URL's longest ``rule`` and its ``verdict`` in an ``own`` struct."""
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "verdict",
        ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = F.array(
        *(F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    url_parts = url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias(
        "path"
    )
    domains = urls.select("url", *url_parts).select(
        "url", "path", F.explode(F.array_distinct(suffixes)).alias("domain")
    )
    rule_match = F.struct("verdict", F.concat("domain", "prefix").alias("rule"))
    return (
        join_lookup(domains, rules, "domain", spread_by=["url"], how="inner")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(
            F.min_by(
                rule_match, F.struct(-F.length(rule_match["rule"]), rule_match)
            ).alias("own")
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, r"/[^/]*\z", "")
        child = F.concat(path, F.lit("/"), segment)
        return (
            F.when(segment == ".", path).when(segment == "..", parent).otherwise(child)
        )

    url_pattern = r"(?s)\A([^/?#]*//[^/?#]*)/([^?#]*)(.*)"
    origin, path, suffix = (
        F.regexp_extract(url, url_pattern, group) for group in (1, 2, 3)
    )
    resolved_path = F.aggregate(F.split(path, "/"), F.lit(""), apply_segment)
    has_dot_segments = path.rlike(r"(?:\A|/)\.\.?(?:/|\z)")
    return F.when(has_dot_segments, F.concat(origin, resolved_path, suffix)).otherwise(
        url
    )
