import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from plaudit import execution
from plaudit.execution import create_small_dataframe
from plaudit.llm.queries import URL_RULES, filter_urls
from plaudit.llm.url_filter import (
    extract_alias_links,
    apply_url_rules,
    resolve_url,
    create_rule_table,
)
from tests.llm.support import COLLIDING_COLUMNS, ascii_lower, assert_rows
from tests.support import physical_plan, read_rows


def make_pages_df(spark, pages):
    pages_df = create_small_dataframe(
        spark, pages, "page_id long, url string, html string"
    )
    return pages_df.withColumns(
        dict.fromkeys([*COLLIDING_COLUMNS, "_url", "page", "verdict"], F.lit("mine"))
    )


def reference_rule_match(url: str | None) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_canonical_link_html(target: str) -> str:
    return f'<head><LINK href="{target}" REL="canonical"></head>'


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    urls = [
        "https://WWW.Example.ORG/es/1?x=/en/#top",
        "http://example.org/en/10",
        "http://example.org/en/2",
        "http://notexample.org/es/1",
        "http://example.org/ES/1",
        "http://example.org",
        "http://É.com/de/?u=http://a.org/",
        "ftp://com/fr/",
        "http://a.com:8080/de/",
        "://",
        "example.org/es/",
        "",
        None,
        "http://" + "a." * 5000 + "com/de/" + "x" * 100_000,
    ]
    pages = [(page_id, url, None) for page_id, url in enumerate(urls)] * 2 + [
        (None, urls[0], "")
    ]
    result_df = apply_url_rules(
        make_pages_df(spark, pages), create_rule_table(spark, URL_RULES)
    )
    expected = [(page_id, *reference_rule_match(url)) for page_id, url, _ in pages]
    assert_rows(result_df, ["page_id", "host", "path", "rule", "verdict"], expected)


def test_block_rules_propagate_to_aliases_unless_one_is_explicitly_allowed(
    spark, monkeypatch
):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", 0)
    meta_refresh = "<meta http-equiv='Refresh' content='0; URL=../one'>"
    cases = [
        (
            "http://a.test/one",
            make_canonical_link_html("//bad.test/x?b=1&amp;c=2"),
            None,
            "block",
            "bad.test/",
        ),
        ("http://a.test/deep/two", meta_refresh, None, "block", "bad.test/"),
        (
            "https://www.a.test:443/one/?utm_source=feed#top",
            None,
            None,
            "block",
            "bad.test/",
        ),
        ("http://a.test/one?page=2", None, None, "allow", None),
        ("http://short.test/0", None, None, "block", "bad.test/"),
        (
            "http://bad.test/y",
            make_canonical_link_html("http://good.test/y"),
            "bad.test/",
            "block",
            None,
        ),
        ("http://good.test/y", None, "good.test", "allow", None),
        (
            "http://a.test/three",
            make_canonical_link_html("http://bad.test/y"),
            None,
            "allow",
            "good.test",
        ),
        ("http://tied.test/", None, "tied.test/", "allow", None),
        (None, make_canonical_link_html("http://bad.test/"), None, "allow", None),
    ]
    redirect_chain = [
        (f"http://short.test/{hop}", f"http://short.test/{hop + 1}") for hop in range(6)
    ]
    redirect_chain += [
        ("http://short.test/6", "http://bad.test/z"),
        (None, "http://bad.test/z"),
    ]
    rules = [
        ("block", "BAD.test", "/"),
        ("allow", "good.test", None),
        ("maybe", "a.test", "/"),
    ]
    rules += [
        ("block", None, "/"),
        ("block", "tied.test", "/"),
        ("allow", "tied.test", "/"),
    ]

    pages_df = make_pages_df(
        spark, [(page_id, *case[:2]) for page_id, case in enumerate(cases)]
    )
    redirects_df = create_small_dataframe(
        spark, redirect_chain, "source string, target string"
    )
    result_df = apply_url_rules(pages_df, create_rule_table(spark, rules), redirects_df)
    assert_rows(result_df, ["url", "html", "rule", "verdict", "alias_rule"], cases)


def test_resolve_url_matches_urljoin(spark):
    bases = ["https://a.test/b/c/d?q=1#f", "http://a.test"]
    hrefs = [
        "e",
        "./e",
        "../e",
        "../../../e/",
        "/e/../f?x=../y",
        "//o.test/e",
        "?p=2",
        "#g",
    ]
    pairs = [(base, href) for base in bases for href in [*hrefs, "http://o.test/"]]
    links_df = create_small_dataframe(spark, pairs, "base string, href string")
    for base, href, actual in links_df.select(
        "*", resolve_url(*map(F.col, links_df.columns))
    ).collect():
        assert actual == urljoin(base, href)


def test_extracts_alias_links_only_from_active_tags(spark):
    active_link = make_canonical_link_html("/live")
    ignored_link = make_canonical_link_html("/dead")
    expected_targets = {
        f"<!-- {ignored_link}\n -->{active_link}": "http://a.test/live",
        f"<SCRIPT async>write('{ignored_link}')</script >{active_link}": "http://a.test/live",
        f"<script-list>{active_link}": "http://a.test/live",
        '<noscript><meta http-equiv="refresh" content="0;url=/notice"></noscript>': None,
        "<!--" * 50_000 + ignored_link: None,
        '<base target="_top"><base href="//b.test/c/">'
        + make_canonical_link_html("d"): "http://b.test/c/d",
        '<base href="../c/">' + make_canonical_link_html("d"): "http://a.test/c/d",
    }
    pages = [
        (page_id, f"http://a.test/b/{page_id}", html)
        for page_id, html in enumerate(expected_targets)
    ]
    actual = extract_alias_links(make_pages_df(spark, pages)).collect()
    assert sorted(actual) == [
        (url, expected_targets[html])
        for _, url, html in pages
        if expected_targets[html]
    ]


def test_handles_empty_pages_and_rules(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []), create_rule_table(spark, [])
        ).collect()
        == []
    )


def test_report_matches_brute_force_without_python_udfs(
    spark, tiny_site, written_plans
):
    report_df = filter_urls(spark, tiny_site)
    pages = read_rows(tiny_site, "pages")
    expected = [(row["page_id"], *reference_rule_match(row["url"])) for row in pages]
    assert sorted(row[:5] for row in report_df.collect()) == sorted(expected)
    for plan in (*written_plans, physical_plan(report_df)):
        assert not re.search("Python|Arrow|Pandas|RDD", plan)
