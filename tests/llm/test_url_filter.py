"""Test URL rule matching, alias extraction and verdict propagation through redirects. All URLs are synthetic."""

from random import Random
from urllib.parse import urljoin

from pyspark.sql.functions import col, struct

from aftercast.llm.queries import (
    ALLOW_RULES,
    BLOCK_RULES,
    URL_RULE_VERDICTS_SQL,
    url_verdicts,
)
from aftercast.llm.url_filter import filter_urls, extract_page_links, build_rule_table
from aftercast.llm.urls import resolve_url
from tests.comparing import assert_same_rows, run_duckdb_sql, collect_sorted_rows
from tests.llm.corpus import table, with_colliding_columns

PAGES = "page_id long, url string, html string"
LINKS = "url string, target string"


def run_url_filter(spark, url_rows, links=(), allow=ALLOW_RULES, block=BLOCK_RULES):
    pages_df = with_colliding_columns(
        table(spark, [(*row, None) for row in url_rows], PAGES)
    )
    return filter_urls(
        pages_df, build_rule_table(spark, allow, block), table(spark, links, LINKS)
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://x.www.example.com/en/": (
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/es/a\nb": ("net", "/es/a\nb", "net/es/", "block"),
        "http://É.net/es": ("É.net", "/es", None, "allow"),
        "http://"
        + "a." * 50_000
        + "net/fr/": ("a." * 50_000 + "net", "/fr/", "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = run_url_filter(
        spark, [(page_id, url) for url in cases for page_id in (1, 1, None)]
    )
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 3
    )


def test_block_propagates_to_all_aliases_unless_allow_takes_precedence(spark):
    redirect_chain = [f"http://hop{i}.test/" for i in Random(1).sample(range(30), 30)]
    short_urls = [f"http://short.test/{i}" for i in range(300)]
    links = [
        *zip(redirect_chain, [*redirect_chain[1:], "http://bad.test/a"]),
        *((url, redirect_chain[0]) for url in short_urls),
    ]
    links += [
        ("http://both.test/", "http://bad.test/b"),
        ("http://bad.test/b", "http://good.test/"),
    ]
    links += [
        ("http://x.test/", "http://y.test/"),
        ("http://y.test/", "http://x.test/"),
        (None, "http://bad.test/c"),
    ]
    expected = dict.fromkeys(
        [*redirect_chain, *short_urls, "https://SHORT.test/1?utm_source=x#top"],
        ("block", "bad.test/"),
    ) | {
        "http://short.test/1?page=2": ("allow", None),
        "http://both.test": ("allow", "good.test/"),
        "http://bad.test/b": ("block", None),
        "http://good.test/": ("allow", None),
        "http://tie.test/": ("allow", None),
        "http://x.test/": ("allow", None),
        None: ("allow", None),
    }
    verdicts_df = run_url_filter(
        spark,
        enumerate(expected),
        links * 2,
        ["good.test/", "tie.test/"],
        ["bad.test/", "tie.test/"],
    )
    actual_df = verdicts_df.select("page_id", struct("verdict", "alias_rule"))
    assert_same_rows(actual_df, enumerate(expected.values()))


def test_resolve_url_matches_urljoin(spark):
    links = [
        "g",
        "./g",
        "../g?x=/../",
        "../../../g",
        "/g/../h",
        "//other.test/g",
        "?y",
        "..",
        "https://b.test/",
    ]
    cases = [
        (base, link)
        for base in ("http://a.test/b/c/d?q", "https://a.test/")
        for link in links
    ]
    resolved_df = table(spark, cases, LINKS).withColumn(
        "absolute", resolve_url(col("url"), col("target"))
    )
    assert_same_rows(resolved_df, [(*case, urljoin(*case)) for case in cases])


def test_combines_aliases_from_html_and_redirect_log(spark, tmp_path):
    canonical_tag = '<link href="//a.net/es/1?a=1&amp;b=2"\nrel="canonical">'
    pages = [
        (1, "http://one.org/", canonical_tag),
        (2, "http://one.org/old/", "<META CONTENT='0; URL=../' HTTP-EQUIV=Refresh>"),
        (
            3,
            "http://three.org/",
            f'<!-- {canonical_tag} --><script>"{canonical_tag}"</script><link rel=icon href=//a.net/es/>',
        ),
        (4, "http://four.org/", None),
        (5, None, "<p>" * 300_000 + canonical_tag),
    ]
    assert collect_sorted_rows(
        extract_page_links(table(spark, pages[:4], PAGES)), "target"
    ) == collect_sorted_rows([("http://a.net/es/1?a=1&b=2",), ("http://one.org/",)])
    table(spark, pages, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    table(spark, [("http://four.org/", "http://one.org/old/")], LINKS).write.parquet(
        f"{tmp_path}/log"
    )
    verdicts_df = url_verdicts(spark, str(tmp_path), redirects=f"{tmp_path}/log")
    assert collect_sorted_rows(verdicts_df.filter("verdict = 'block'"), "page_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_handles_empty_tables(spark):
    assert run_url_filter(spark, []).collect() == []
    assert collect_sorted_rows(
        run_url_filter(spark, [(1, "http://a.net/es/")], allow=(), block=()), "verdict"
    ) == [("allow",)]


def test_sample_data_without_links_matches_rules_only_sql(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir).drop("alias_class", "alias_rule")
    assert_same_rows(verdicts_df, run_duckdb_sql(URL_RULE_VERDICTS_SQL, sample_dir))
