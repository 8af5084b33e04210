"""Test URL filter rules and block propagation to aliases. All sites are fictional."""

from chartlake.llm import queries
from chartlake.llm.alias_links import extract_alias_links
from chartlake.llm.tables import PAGES_SCHEMA
from chartlake.llm.url_filter import RULES_SCHEMA, classify_pages
from chartlake.schemas import STRING, record
from tests.llm.corpora import (
    sort_rows,
    add_conflicting_columns,
    read_input_columns,
    table,
)


def reference_url_decision(url: str | None, rules) -> tuple:
    host_and_path = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    matching_rules = [
        (len(domain + prefix), verdict == "allow", domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])


def make_canonical_link_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    rules = [*queries.URL_RULES, ("block", "tie.net", "/"), ("allow", "tie.net", "/")]
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://example.org?/es/",
    ]
    urls += [
        "HTTP://A.Example.ORG/es/x#y",
        "http://badexample.org/es/",
        "http://example.org/ES/",
    ]
    urls += [
        "x://example.org/en/10?u=http://a.com/de/",
        "http://example.org:80/es/",
        "s://com/de/",
    ]
    urls += [
        "http://É.com/de/\nx",
        "http://tie.net/",
        "http://" + "a." * 50_000 + "com/de/",
    ]
    rows = [(i or None, url, None) for i, url in enumerate(urls)] * 2
    invalid_rules = [(None, "org", "/es/x"), ("block", None, "/"), ("block", "", "")]
    pages_df = add_conflicting_columns(table(spark, PAGES_SCHEMA, rows))
    result_df = classify_pages(
        pages_df, table(spark, RULES_SCHEMA, rules + invalid_rules)
    ).drop("blocked_via")
    assert sort_rows(result_df) == sort_rows(
        (page_id, *reference_url_decision(url, rules)) for page_id, url, _ in rows
    )


def test_matches_correct_rule_for_host_with_many_rules(spark):
    verdicts = {f"/{i}": "allow" if i % 3 else "block" for i in range(30_000)}
    rules = [(verdict, "busy.test", path) for path, verdict in verdicts.items()]
    pages = [
        (page_id, f"http://busy.test{path}.html", None)
        for page_id, path in enumerate(verdicts)
    ]
    result_df = classify_pages(
        table(spark, PAGES_SCHEMA, pages), table(spark, RULES_SCHEMA, rules + rules[:9])
    )
    assert sort_rows(result_df.select("path", "rule", "verdict")) == sort_rows(
        (f"{path}.html", f"busy.test{path}", verdict)
        for path, verdict in verdicts.items()
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (1, "http://bad.test/a", make_canonical_link_html("https://copy.test/a#top")),
        (2, "http://COPY.test/a", None),
        (3, "http://copy.test/a?page=2", None),
        (4, "http://good.test/", make_canonical_link_html("//copy.test/a")),
        (
            5,
            "http://behind.test/",
            '<meta http-equiv=refresh content="0; url=http://good.test">',
        ),
        (6, "http://hop0.test/", None),
        (7, "http://free.test/", make_canonical_link_html("/home")),
        (8, None, make_canonical_link_html("http://bad.test/a")),
        *[
            (
                100 + n,
                f"http://fan{n}.test/",
                make_canonical_link_html("http://copy.test/a"),
            )
            for n in range(60)
        ],
    ]
    redirects = [
        (f"http://hop{n}.test/", f"http://hop{n + 1}.test/") for n in range(12)
    ]
    redirects += [
        ("http://hop12.test/", "http://x.bad.test/"),
        (None, "http://bad.test/"),
        ("a", "b"),
    ]
    rules_df = table(
        spark, RULES_SCHEMA, [("block", "Bad.test", None), ("allow", "good.test", "/")]
    )
    redirects_df = table(spark, record(source=STRING, target=STRING), redirects)
    rows = classify_pages(
        table(spark, PAGES_SCHEMA, pages), rules_df, redirects_df
    ).collect()
    assert len(rows) == len(pages)
    assert {row.page_id: row.blocked_via for row in rows if row.verdict == "block"} == {
        1: None,
        6: "x.bad.test/",
        **dict.fromkeys([2, 5, *range(100, 160)], "bad.test/a"),
    }


def test_extracts_links_only_from_valid_canonical_and_refresh_tags(spark):
    html = f"""
        <!-- {make_canonical_link_html("/commented")} --><script>write('{make_canonical_link_html("/scripted")}')</script>
        <link rel=stylesheet href="/canonical.css"><link rel="canonical"><p>rel="canonical"</p>
        <LINK HREF='../up?a=1&amp;b=2' REL="alternate Canonical"/>{make_canonical_link_html("http://[broken")}
        <meta http-equiv="refresh" content="30"><base href="http://other.test/in/">
        <meta content="5;URL='next'" http-equiv="Refresh">{"<link " * 50_000}
    """
    links_df = extract_alias_links(
        table(spark, PAGES_SCHEMA, [(1, "http://site.test/a/b/c", html)])
    )
    assert [row.target for row in links_df.collect()] == [
        "http://site.test/a/up?a=1&b=2",
        "http://other.test/in/next",
    ]


def test_empty_tables_block_nothing(spark):
    empty_rules_df = table(spark, RULES_SCHEMA, [])
    assert (
        sort_rows(classify_pages(table(spark, PAGES_SCHEMA, []), empty_rules_df)) == []
    )
    result_df = classify_pages(
        table(spark, PAGES_SCHEMA, [(1, "http://a.test/", "")]), empty_rules_df
    )
    assert sort_rows(result_df) == [(1, "a.test", "/", None, "allow", None)]


def test_query_classifies_every_page(spark, folders):
    pages = read_input_columns(folders["sf0.1"], "pages", "page_id", "url")
    expected = [
        (page_id, *reference_url_decision(url, queries.URL_RULES), None)
        for page_id, url in pages
    ]
    assert sort_rows(queries.url_verdicts(spark, folders["sf0.1"])) == sort_rows(
        expected
    )
