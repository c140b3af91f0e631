"""URL allow and block rules, with blocks propagated to every alias of a URL. Uses only DataFrame operations.

Redirects and canonical links indicate that two URLs serve the same content, so blocking only one would let that
content through under the other. Each connected component of the link graph is a set of aliases.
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
    inline,
    isnull,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from tillroll.llm.urls import (
    normalise_url,
    ascii_lower,
    extract_canonical_and_refresh_urls,
    extract_host,
    extract_path,
    resolve_url,
)
from tillroll.operators.components import connected_components
from tillroll.operators.joins import (
    prepare_lookup,
    broadcast_if_small,
    allow_skew_split,
)
from tillroll.sources.folders import checkpoint_reliably

ALLOW = "allow"
BLOCK = "block"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, blocked_alias)`` for every ``(page_id, url, html)`` row.

    A rule ``(action, host, path)`` matches URLs on its host or any subdomain by path prefix. The longest matching
    rule determines the verdict, and allow rules win ties. Rules without a host, or with an action other than
    ``allow`` or ``block``, are ignored; a null path matches all paths.

    A page with no matching rule is blocked if a rule blocks any of its aliases, and ``blocked_alias`` is then the
    first of those in sort order. Allow rules apply only to the URLs they match, not to their aliases. Links are read
    from the HTML and from ``redirects``, a crawl log of ``(url, target)`` rows. They are undirected, and their
    endpoints need not be in ``pages``. A null URL, or one without ``://``, has an empty host and path and is allowed.
    Null HTML contributes no links. Duplicate rows are evaluated separately.
    """
    rules = checkpoint_reliably(_normalise_rules(rules))
    pages = checkpoint_reliably(
        pages.select(
            "page_id",
            "url",
            extract_canonical_and_refresh_urls("html").alias("targets"),
        )
    )
    links = pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = links.withColumn("target", resolve_url("target", "url"))
    links = checkpoint_reliably(
        links.select(
            normalise_url("url").alias("a"), normalise_url("target").alias("b")
        )
    )
    components = connected_components(links, "a", "b").toDF("address", "component")
    aliases = components.unionByName(
        components.select(col("component").alias("address"), "component").distinct()
    )

    pages = _with_host_and_path(pages, "url").withColumn(
        "address", normalise_url("url")
    )
    aliases = _with_host_and_path(aliases, "address")
    host_paths = pages.select("host", "path").unionByName(
        aliases.select("host", "path")
    )
    matches = checkpoint_reliably(_match_rules(host_paths, rules))

    blocked_aliases = aliases.join(
        matches.where(col("action") == BLOCK), ["host", "path"]
    )
    blocked_components = blocked_aliases.groupBy("component").agg(
        F.min(substr("address", lit(len("://") + 1))).alias("blocked_alias")
    )
    inherited_blocks = aliases.join(
        allow_skew_split(blocked_components), "component"
    ).select("address", "blocked_alias")
    joined_df = pages.join(allow_skew_split(matches), ["host", "path"], "left").join(
        inherited_blocks, "address", "left"
    )
    blocked_by = when(isnull("rule"), col("blocked_alias"))
    verdict = coalesce("action", when(isnull(blocked_by), ALLOW).otherwise(BLOCK))
    return joined_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_by.alias("blocked_alias"),
    )


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(action, host, path)`` rules. Prefer reading large rule sets from a file."""
    entries = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        inline(entries.cast("array<struct<action:string,host:string,path:string>>"))
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
    path = coalesce("path", lit(""))
    return valid_rules.select(
        "action", ascii_lower("host").alias("rule_host"), path.alias("rule_path")
    ).distinct()


def _with_host_and_path(df: DataFrame, url_col: str) -> DataFrame:
    return df.withColumns(
        {"host": extract_host(url_col), "path": extract_path(url_col)}
    )


def _match_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best match as ``(host, path, rule, action)`` for each host and path that matches a rule.

    Each host is expanded to its parent domains, and each path to the prefixes whose lengths occur in that domain's
    rules. Both lookups are equi-joins, so the cost per URL is little higher with a million rules on a site than one.
    """
    max_labels = rules.agg(F.max(size(split("rule_host", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    prefix_lengths = prepare_lookup(
        rules.select("rule_host", length("rule_path").alias("length")).distinct()
    )
    rule = concat("rule_host", "rule_path")
    precedence = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    return (
        host_paths.withColumn("rule_host", explode(domains))
        .join(prefix_lengths, "rule_host")
        .withColumn("rule_path", left("path", "length"))
        .join(broadcast_if_small(rules), ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.action")
    )
