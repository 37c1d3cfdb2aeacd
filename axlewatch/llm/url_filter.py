"""URL filtering that propagates a block to every alias of the blocked address.

Aliases are the connected components of the redirect and canonical link graph. Everything runs as
DataFrame operations. Rules are looked up per row, so as long as the rules and blocked aliases are
small enough to broadcast, only addresses that have aliases are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    left,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from axlewatch.llm.alias_blocks import propagate_blocked_status
from axlewatch.llm.joins import broadcast_if_small
from axlewatch.llm.text import ascii_lower
from axlewatch.llm.urls import (
    url_without_scheme,
    extract_canonical_and_refresh_links,
    extract_host,
    url_path,
)
from axlewatch.sources.scratch import staged

ALLOW = "allow"
BLOCK = "block"
RULE_SCHEMA = "verdict string, host string, path string"

# Maximum rules per host for a linear scan on each page. Above this, a prefix join is used.
_RULES_TRIED_IN_TURN = 256


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest match takes precedence, and allow wins ties. A null rule
    path is treated as empty; rules with no host or an unknown verdict are ignored.

    A URL that matches no rule is blocked if it is an alias of a blocked URL, crawled or not, and is
    otherwise allowed. Aliases come from the pages' HTML and from ``redirects`` (``source``,
    ``target``). An explicit allow takes precedence: such a URL neither inherits a block from its
    aliases nor propagates one.

    Returns one row per input row: ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``
    and ``blocked_alias``, the lexicographically smallest address the block was inherited from. A
    null URL or one without ``://`` has an empty host and path and is allowed. Null HTML declares no
    aliases, and HTML is scanned in full regardless of length. Duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        col("verdict").alias("ruling"),
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )
    url = col("url")
    host_path_columns = [extract_host(url).alias("host"), url_path(url).alias("path")]
    urls = pages.select(
        "page_id", "url", *host_path_columns, url_without_scheme(url).alias("address")
    )

    edges = _build_alias_edges(pages, redirects)
    vertices = (
        edges.select(explode(array("a", "b")).alias("address"))
        .distinct()
        .withColumn("url", concat(lit("://"), "address"))
        .select("address", *host_path_columns)
    )
    match_rules = _build_rule_matcher(staged(rules.distinct(), "url-rules"))
    blocked_aliases = _find_blocked_aliases(edges, match_rules(vertices))

    blocked_alias = when(col("rule").isNull(), col("blocked_alias"))
    verdict = coalesce(
        "ruling", when(blocked_alias.isNotNull(), BLOCK).otherwise(ALLOW)
    )
    return (
        match_rules(urls)
        .join(broadcast_if_small(blocked_aliases), "address", "left")
        .withColumns({"verdict": verdict, "blocked_alias": blocked_alias})
        .select("page_id", "url", "host", "path", "rule", "verdict", "blocked_alias")
    )


def _build_alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    links = extract_canonical_and_refresh_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    edges = links.select(
        url_without_scheme(col("source")), url_without_scheme(col("target"))
    ).toDF("a", "b")
    return staged(edges.distinct(), "url-links").filter("a != b")


def _rule_priority(domain: Column, prefix: Column, verdict: Column) -> Column:
    """Build a sortable struct for a matching rule; the maximum takes precedence."""
    rule = concat(domain, prefix)
    fields = {
        "length": length(rule),
        "allows": verdict == ALLOW,
        "host_length": length(domain),
    }
    fields |= {"rule": rule, "ruling": verdict}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _build_rule_matcher(rules: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds the best ``rule`` and ``ruling`` by ``host`` and ``path``."""
    domain_depth = size(split("domain", r"\."))
    rule_counts = rules.groupBy("domain").count()
    depths, max_rules = rule_counts.agg(
        sort_array(collect_set(domain_depth)), F.max("count")
    ).first()
    domains = [substring_index("host", ".", -depth) for depth in depths or [1]]
    match_rules = (
        _match_rules_per_row
        if (max_rules or 0) <= _RULES_TRIED_IN_TURN
        else _match_rules_by_prefix_join
    )
    return lambda places: match_rules(places, rules, domains).select(
        *places.columns, "best.rule", "best.ruling"
    )


def _match_rules_per_row(
    places: DataFrame, rules: DataFrame, domains: list[Column]
) -> DataFrame:
    """Join each row to the rules for its parent ``domains`` and keep the ``best`` match."""
    rule_list = collect_list(struct("prefix", "ruling")).alias("listed")
    rules_by_domain = broadcast_if_small(
        staged(rules.groupBy("domain").agg(rule_list), "url-hosts")
    )

    def get_match_priority(rule: Column) -> Column:
        is_match = col("path").startswith(rule["prefix"])
        return when(
            is_match, _rule_priority(col("domain"), rule["prefix"], rule["ruling"])
        )

    places = places.withColumn("best", lit(None))
    for domain in domains:
        places = (
            places.join(rules_by_domain, domain == col("domain"), "left")
            .withColumn(
                "best",
                greatest("best", array_max(transform("listed", get_match_priority))),
            )
            .drop("domain", "listed")
        )
    return places


def _match_rules_by_prefix_join(
    places: DataFrame, rules: DataFrame, domains: list[Column]
) -> DataFrame:
    """Look up each URL once per rule prefix length to avoid scanning all of its host's rules."""
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    best_matches = (
        places.select("host", "path", explode(array(*domains)).alias("domain"))
        .join(broadcast_if_small(staged(prefix_lengths, "url-rule-lengths")), "domain")
        .withColumn("length", explode("lengths"))
        .withColumn("prefix", left("path", "length"))
        .join(broadcast_if_small(rules), ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(
            F.max(_rule_priority(col("domain"), col("prefix"), col("ruling"))).alias(
                "best"
            )
        )
    )
    return places.join(staged(best_matches, "url-rulings"), ["host", "path"], "left")


def _find_blocked_aliases(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``address`` and ``blocked_alias`` for all vertices connected to a blocked address."""
    matched = staged(
        vertices.filter("ruling IS NOT NULL").select("address", "ruling"), "url-aliases"
    )
    allowed, blocked = (
        matched.filter(col("ruling") == verdict).drop("ruling")
        for verdict in (ALLOW, BLOCK)
    )
    for endpoint in ("a", "b"):
        edges = edges.join(allowed.toDF(endpoint), endpoint, "left_anti")
    return propagate_blocked_status(edges, blocked)
