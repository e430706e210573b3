"""URL rules and their spread to other addresses, on made-up pages."""

from urllib.parse import urljoin

import pytest

from depotkit.llm.url_filter import declared_aliases, judge_pages

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_longest_rule_and_spread_over_aliases(spark, rules):
    pages = [
        (1, "https://A.example.com/en/x?q#f", None), (2, "http://m.www.example.com/en/", None), (3, "http://example.com/de", None),
        (4, "http://site.net/es/1", None), (5, "http://site.net/en/1", None), (6, "http://other.org/a", None),
        (7, "http://free.com/a", None), (8, None, None), (9, "no scheme.com/", None), (10, "http://example.com", None),
        (11, "http://notexample.com/en/", None), (12, "x://y.net/es/://z", None), (6, "http://other.org/a", None),
        (13, "http://alone.org/", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, host string")
    aliases = spark.createDataFrame([
        ("http://other.org/a", "http://gone.org/b"), ("http://gone.org/b", "http://site.net/es/1"),
        ("http://free.com/a", "http://gone.org/b"), ("http://alone.org/", None)], "url string, other string")
    got = judge_pages(df, rules, aliases).collect()
    assert len(got) == len(pages)
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"], r["alias_of"]) for r in got} == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block", None),
        2: ("m.www.example.com", "/en/", "www.example.com/en/", "allow", None),
        3: ("example.com", "/de", "com/", "allow", None),
        4: ("site.net", "/es/1", "net/es/", "block", None),
        5: ("site.net", "/en/1", None, "allow", None),
        6: ("other.org", "/a", None, "block", "http://site.net/es/1"),
        7: ("free.com", "/a", "com/", "allow", None),
        8: ("", "", None, "allow", None), 9: ("", "", None, "allow", None),
        10: ("example.com", "", None, "allow", None),
        11: ("notexample.com", "/en/", "com/", "allow", None),
        12: ("y.net", "/es/://z", "net/es/", "block", None),
        13: ("alone.org", "/", None, "allow", None)}


def test_aliases_that_pages_declare(spark):
    html = [
        '<head><LINK href="https://a.org/1?x&amp;y" rel="canonical"></head>', "<link rel=canonical href=/2>",
        '<meta http-equiv="refresh" content="0; url=http://b.org/3">', '<link rel="stylesheet" href="http://c.org/4">',
        '<link rel="canonical" href="mailto:x@y.org">', None, ""]
    df = spark.createDataFrame([(f"http://s.org/{k}#x", h) for k, h in enumerate(html)], "url string, html string")
    assert sorted(map(tuple, declared_aliases(df).collect())) == [
        ("http://s.org/0#x", "https://a.org/1?x&y"), ("http://s.org/1#x", "http://s.org/2"), ("http://s.org/2#x", "http://b.org/3")]


def test_relative_addresses_lead_where_links_do(spark):
    pages = ["http://s.org/a/b/c?d/e#f", "https://s.org", "http://s.org/a/"]
    targets = ["//t.org/p", "here.html", "/x", "?q=/..", "../up?to=http://z.org/../y", "./", "..", "a/./b/../c", "../../../top", "http://u.org/1/../2"]
    df = spark.createDataFrame([(page, f'{base}<link rel="canonical" href="{t}">') for page in pages
                                for base in ("", '<base href="../other/">') for t in targets], "url string, html string")
    expected = [urljoin(start, t) for page in pages for start in (page, urljoin(page, "../other/")) for t in targets]
    assert sorted(r["other"] for r in declared_aliases(df).collect()) == sorted(expected)


def test_a_block_follows_chains_of_declared_aliases(spark, rules):
    link, send = '<link rel="canonical" href="%s">', '<meta http-equiv="refresh" content="0; url=%s">'
    pages = [(1, "http://a.org/1", link % "http://b.org/2"), (2, "http://b.org/2", send % "http://c.org/3"),
             (3, "http://c.org/3", link % "http://site.net/es/4"), (4, "http://site.net/es/4", ""),
             (5, "http://d.org/5", send % "http://e.org/6"), (10, "http://f.org/10", "<p>no link</p>"), (20, "http://g.org/20", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: (r["verdict"], r["alias_of"]) for r in judge_pages(df, rules, declared_aliases(df)).collect()}
    by_alias, free = ("block", "http://site.net/es/4"), ("allow", None)
    assert got == {1: by_alias, 2: by_alias, 3: by_alias, 4: ("block", None), 5: free, 10: free, 20: free}


def test_no_rows(spark, rules):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_pages(df, rules, declared_aliases(df)).count() == 0
