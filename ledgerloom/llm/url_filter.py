"""Filter pages by URL rules, propagating rules across aliases so blocks cannot be bypassed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    lit,
    octet_length,
    struct,
    transform,
    when,
    zeroifnull,
)

from ledgerloom.llm import urls
from ledgerloom.llm.components import find_connected_components
from ledgerloom.operators.hot_groups import salted_left_join
from ledgerloom.session import materialize_as_table

ALLOW, BLOCK = "allow", "block"

# Rule tables larger than this use a salted join instead of a broadcast join.
MAX_BROADCAST_RULE_BYTES = 16 << 20

_BYTES_PER_RULE_ROW = 64


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    guess_aliases: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_RULE_BYTES,
) -> DataFrame:
    """Return a `verdict` of `allow` or `block` for each page.

    `rules` has the columns `host`, `path` and `action`. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest matching `rule` applies, and
    `allow` wins ties.

    A page with no matching rule inherits from its aliases: all addresses in its connected component
    of declared links, whether crawled or not. Declared links are canonical links, meta refresh tags
    and the `redirects` from `url` to `location`. The page is allowed if a rule allows any alias,
    otherwise blocked if a rule blocks one, and otherwise allowed by default.

    With `guess_aliases`, a page that neither a rule nor a declared alias decides also follows links
    inferred by URL canonicalization (see `urls.canonicalize_url`). An inferred alias therefore
    never overrides a declared one.

    `decided_by` is `rule`, `alias`, `guess` or `default`. `alias_rule` is the inherited rule, and
    `alias_links` lists the link types through which it can reach the page's own address:
    `canonical`, `refresh`, `redirect` or `guessed`. `alias_class` is the smallest declared alias.

    Edge cases: the output has one row per row of `pages`, including duplicates and null ids. A null
    URL, or one without `://`, has an empty host and path and no aliases, and is allowed. Null or
    empty HTML declares no links, and long HTML is searched in full. Rules without a host or a known
    action are ignored, and a null path matches every path. Empty input returns no rows. Other
    columns are ignored.
    """
    page_links = materialize_as_table(
        pages.select(
            "page_id", "url", urls.extract_declared_links(col("html")).alias("targets")
        )
    )
    page_addresses = page_links.select(
        "page_id", "url", urls.address(col("url")).alias("address")
    )
    edge_sets = {
        "alias": materialize_as_table(_build_declared_edges(page_links, redirects))
    }
    addresses = (
        page_addresses.select("address")
        .dropna()
        .union(_explode_endpoints(edge_sets["alias"]).select("address"))
    )
    if guess_aliases:
        edge_sets["guess"] = edge_sets["alias"].union(
            materialize_as_table(_infer_alias_edges(addresses))
        )
        addresses = addresses.union(edge_sets["guess"].select("dst"))
    rule_matches = materialize_as_table(
        _match_longest_prefix_rules(addresses.distinct(), rules, max_broadcast_bytes)
    )

    address_rules = rule_matches
    for source, edges in edge_sets.items():
        address_rules = address_rules.join(
            _propagate_rules(edges, rule_matches).toDF("address", source),
            "address",
            "full",
        )
    page_rules = salted_left_join(
        page_addresses, materialize_as_table(address_rules), ["address"], ["page_id"]
    )
    has_rule = col("rule").isNotNull()
    inherited_rules = (
        when(
            ~has_rule & col(source).action.isNotNull(),
            col(source).withField("way", lit(source)),
        )
        for source in edge_sets
    )
    return page_rules.withColumn("passed_on", coalesce(*inherited_rules)).select(
        "page_id",
        urls.host(col("address")).alias("host"),
        urls.path(col("address")).alias("path"),
        "rule",
        coalesce("action", "passed_on.action", lit(ALLOW)).alias("verdict"),
        coalesce(when(has_rule, "rule"), "passed_on.way", lit("default")).alias(
            "decided_by"
        ),
        coalesce("alias.component", "address").alias("alias_class"),
        col("passed_on.rule").alias("alias_rule"),
        array_join("passed_on.kinds", " ").alias("alias_links"),
    )


def _build_declared_edges(
    page_links: DataFrame, redirects: DataFrame | None
) -> DataFrame:
    """Return (`src`, `dst`, `kind`) edges between addresses declared to be the same page."""
    links = page_links.select("url", inline("targets"))
    if redirects is not None:
        links = links.union(redirects.select("url", "location", lit("redirect")))
    links_with_src = links.withColumn("src", urls.address(col("url")))
    target = urls.resolve_url(col("src"), col("location"))
    return links_with_src.select("src", target.alias("dst"), "kind").filter(
        "src != dst"
    )


def _infer_alias_edges(addresses: DataFrame) -> DataFrame:
    canonical_address = urls.canonicalize_url(col("address"))
    edges = addresses.distinct().select("address", canonical_address, lit("guessed"))
    return edges.toDF("src", "dst", "kind").filter("src != dst")


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("address"), "kind")


def _propagate_rules(edges: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Return each linked `address` with its `component`'s top-priority rule and its edge `kinds`."""
    components = find_connected_components(edges).toDF("address", "component")
    top_rule = F.min(struct("action", "rule")).alias("strongest")
    component_rules = (
        components.join(rule_matches, "address").groupBy("component").agg(top_rule)
    )
    edge_kinds = (
        _explode_endpoints(edges)
        .groupBy("address")
        .agg(array_sort(collect_set("kind")).alias("kinds"))
    )
    return (
        salted_left_join(components, component_rules, ["component"], ["address"])
        .join(edge_kinds, "address")
        .select(
            "address",
            struct("component", "strongest.action", "strongest.rule", "kinds"),
        )
    )


def _match_longest_prefix_rules(
    addresses: DataFrame, rules: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return the longest matching `rule` and its `action` for each address that has a match.

    Each domain suffix of an address is joined to the distinct path lengths of that domain's rules,
    and the address's path prefixes of those lengths are then equi-joined to the rules. This keeps
    the cost from growing with the number of rules per domain.
    """
    normalized_rules = materialize_as_table(_normalize_rules(rules))
    row_bytes = octet_length("domain") + octet_length("prefix") + _BYTES_PER_RULE_ROW
    can_broadcast = (
        normalized_rules.agg(zeroifnull(F.sum(row_bytes))).first()[0]
        <= max_broadcast_bytes
    )

    def join_lookup(
        df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(lookup_df), join_keys, "left")
        return salted_left_join(df, lookup_df, join_keys, ["address"])

    address = col("address")
    prefix_lengths = normalized_rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    domains = addresses.select(
        address,
        urls.path(address).alias("path"),
        explode(urls.get_domain_suffixes(address)).alias("domain"),
    )
    prefixes = transform("lengths", lambda length: left("path", length))
    candidates = join_lookup(domains, prefix_lengths, ["domain"]).withColumn(
        "prefix", explode(prefixes)
    )
    rule = concat("domain", "prefix").alias("rule")
    return (
        join_lookup(
            candidates.select("address", "domain", "prefix"),
            normalized_rules,
            ["domain", "prefix"],
        )
        .dropna(subset="action")
        .groupBy("address")
        .agg(F.min(struct(-F.length(rule), "action", rule)).alias("best"))
        .select("address", "best.rule", "best.action")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Keep one `action` per `domain` and `prefix`. As above, `allow` wins because it sorts first."""
    domain = urls.lower_ascii(col("host")).alias("domain")
    return (
        rules.filter((col("host") != "") & col("action").isin(ALLOW, BLOCK))
        .groupBy(domain, coalesce("path", lit("")).alias("prefix"))
        .agg(F.min("action").alias("action"))
    )
