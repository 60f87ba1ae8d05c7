"""Rule-based URL allow/block filtering, with verdicts propagated to aliases of the same page.

Redirects and canonical links form the edges of a URL graph. Each connected component is a set of aliases,
so a blocked page cannot bypass the filter through a link shortener or a mirror.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from aftercast.llm.urls import normalize_url, extract_alias_urls, url_host, url_path
from aftercast.operators.components import connected_components
from aftercast.operators.joins import skew_safe_join
from aftercast.session import create_local_df
from aftercast.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Rules such as ``example.com/en/`` as rows of ``rule`` and ``verdict``. A long list can be read as a table."""
    rows = [(rule, ALLOW) for rule in allow] + [(rule, BLOCK) for rule in block]
    return create_local_df(
        spark, rows, StructType.fromDDL("rule string, verdict string")
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh redirect in the pages' ``html``."""
    return pages.select(
        "url", explode(extract_alias_urls(col("url"), col("html"))).alias("target")
    )


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url = col("url")
    return urls.withColumns(
        {"host": url_host(url), "path": url_path(url), "node": normalize_url(url)}
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule for each host and path that has a match, using only equi-joins."""
    rule_url = concat(lit("://"), "rule")
    rules = rules.select(
        "rule",
        "verdict",
        url_host(rule_url).alias("domain"),
        url_path(rule_url).alias("prefix"),
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    matches = (
        urls.select("host", "path", explode(domains).alias("domain"))
        .join(
            rules.select("domain", length("prefix").alias("size")).distinct(), "domain"
        )
        .withColumn("prefix", left("path", "size"))
        .join(rules, ["domain", "prefix"])
    )
    best_match = F.max(
        struct(length("rule"), col("verdict") == ALLOW, "rule", "verdict")
    )
    return matches.groupBy("host", "path").agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_class`` and ``alias_rule``.

    A rule matches its host and all subdomains by path prefix. The longest match wins, and allow rules win ties.
    ``links`` has a ``url`` and a ``target`` per redirect or canonical link; neither has to appear in ``pages``.

    A direct match always takes precedence. A page without one inherits from the rules matching its aliases, where an
    explicit allow overrides any block, and ``alias_rule`` holds the rule applied. All other pages are allowed.
    ``alias_class`` is the smallest normalized URL in the component, or null for a page without aliases.

    A null URL, or one without ``://``, has an empty host and path and no aliases. Duplicate rows are preserved, and
    ``pages``, ``rules`` and ``links`` may all be empty.
    """
    links = materialise(links.select("url", "target"))
    edges = links.select(
        normalize_url(col("url")).alias("node"),
        normalize_url(col("target")).alias("peer"),
    )
    components = materialise(connected_components(edges))

    pages = _with_url_parts(pages.select("page_id", "url"))
    link_urls = _with_url_parts(
        links.select(explode(array("url", "target")).alias("url"))
    )
    all_urls = (
        pages.drop("page_id").unionByName(link_urls).filter(col("node").isNotNull())
    )
    matched_rules = materialise(_match_longest_rules(all_urls, rules))

    top_priority_rule = F.max(
        struct(col("verdict") == ALLOW, length("rule"), "rule", "verdict")
    )
    matched_aliases = skew_safe_join(
        skew_safe_join(all_urls, components, ["node"]), matched_rules, ["host", "path"]
    )
    inherited_rules = skew_safe_join(
        components,
        matched_aliases.groupBy("root").agg(top_priority_rule.alias("inherited")),
        ["root"],
        "left",
    )
    return skew_safe_join(
        skew_safe_join(pages, matched_rules, ["host", "path"], "left"),
        inherited_rules,
        ["node"],
        "left",
    ).select(
        *("page_id", "host", "path", "rule"),
        coalesce("verdict", "inherited.verdict", lit(ALLOW)).alias("verdict"),
        col("root").alias("alias_class"),
        when(col("rule").isNull(), col("inherited.rule")).alias("alias_rule"),
    )
