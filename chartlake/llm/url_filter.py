"""Filter pages with URL allow and block rules, propagating blocks to page aliases.

URLs connected by redirects and canonical links, transitively and in either direction, are aliases
of one page. If a rule blocks one of them, all are blocked, except those explicitly allowed by a
rule. Allow verdicts never propagate, so a page cannot evade a block by linking to an allowed one.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnull,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    struct,
    substr,
    transform,
    translate,
    when,
)

from chartlake.llm.alias_links import extract_alias_links
from chartlake.operators.graphs import connected_components
from chartlake.schemas import STRING, record
from chartlake.sources.scratch import Workspace, materialize, staged

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = record(verdict=STRING, host=STRING, path=STRING)

_HOST_PATH_QUERY = "://([^/?#]*)([^?#]*)([^#]*)"


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matching `rule`, `verdict` and `blocked_via`.

    `pages` has `page_id`, `url` and `html`; `redirects`, an optional crawler log, has `source` and
    `target`. `rules` follows `RULES_SCHEMA`. A rule matches its host and all subdomains by path
    prefix. The longest match takes precedence, and ties resolve to allow. A page with no matching
    rule is allowed unless it has a blocked alias; `blocked_via` then holds the first in sort order.

    Aliases need not appear in `pages`. A null URL, or one without `://`, has an empty host and
    path and no aliases. Rules without a host or a known verdict are ignored, and a null path
    matches every path. Duplicate rows are preserved.
    """
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    urls = pages.select(
        "page_id", *_host_and_path(col("url")), _normalize_url("url").alias("node")
    )
    with Workspace() as scratch:
        index = _RuleIndex(rules, scratch)
        with_rules = urls.join(index.winners(urls), ["host", "path"], "left")
        with_aliases = with_rules.join(
            _find_blocked_aliases(links, index), "node", "left"
        )
    blocked_via = when(isnull("rule"), col("blocked_via"))
    verdict = coalesce("verdict", when(blocked_via.isNull(), ALLOW).otherwise(BLOCK))
    return with_aliases.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_via.alias("blocked_via"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_and_path(url: Column) -> list[Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, i) for i in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _normalize_url(url_col: str) -> Column:
    """Return the normalised URL from `://` on, without the fragment, or null if it has no host."""
    host, path = _host_and_path(col(url_col))
    query = regexp_extract(url_col, _HOST_PATH_QUERY, 3)
    normalized = concat(lit("://"), host, when(path == "", "/").otherwise(path), query)
    return when(host != "", normalized)


class _RuleIndex:
    """An index that matches URLs to rules with equi-joins, for rule lists of any size.

    The join keys are each domain suffix of the URL's host, and its path truncated to each prefix
    length in that domain's rules. This avoids a cross join of a large host's pages and rules.
    """

    def __init__(self, rules: DataFrame, scratch: Workspace):
        valid_rules = rules.filter(
            col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
        )
        domain = _ascii_lower(col("host"))
        prefix = coalesce("path", lit(""))
        normalized = valid_rules.select(
            domain.alias("domain"), prefix.alias("prefix"), "verdict"
        )
        self._rules = scratch.store(normalized.distinct())
        lengths = collect_set(F.length("prefix")).alias("lengths")
        self._domains = scratch.store(self._rules.groupBy("domain").agg(lengths))
        self._deepest = (
            self._domains.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
        )

    def winners(self, urls: DataFrame) -> DataFrame:
        """Return the best matching `rule` and `verdict`, if any, per distinct `host` and `path`."""
        host, path = col("host"), col("path")
        depths = sequence(lit(1), least(_count_host_labels("host"), lit(self._deepest)))
        domains = transform(
            depths,
            lambda depth: call_function("substring_index", host, lit("."), -depth),
        )
        lengths = F.filter("lengths", lambda length: length <= F.length(path))
        prefixes = transform(lengths, lambda length: left(path, length))
        matches = (
            urls.select(host, path, explode(domains).alias("domain"))
            .join(self._domains, "domain")
            .select(host, path, "domain", explode(prefixes).alias("prefix"))
            .join(self._rules, ["domain", "prefix"])
        )
        rule = concat("domain", "prefix").alias("rule")
        best = F.max(struct(F.length(rule), col("verdict") == ALLOW, rule, "verdict"))
        best_matches = matches.groupBy(host, path).agg(best.alias("best"))
        return materialize(best_matches.select(host, path, "best.rule", "best.verdict"))


def _count_host_labels(host_col: str) -> Column:
    return regexp_count(host_col, lit(r"\.")) + 1


def _find_blocked_aliases(links: DataFrame, index: _RuleIndex) -> DataFrame:
    """Map each URL (`node`) to the first blocked URL (`blocked_via`) in its component, if any."""
    edges = links.select(
        _normalize_url("source").alias("a"), _normalize_url("target").alias("b")
    )
    with staged(edges.filter(col("a") != col("b")).distinct()) as edges:
        components = connected_components(edges)
    urls = components.select("*", *_host_and_path(col("node")))
    blocked = index.winners(urls).filter(col("verdict") == BLOCK)
    blocked_via = substr(F.min("node"), lit(len("://") + 1)).alias("blocked_via")
    blocked_components = (
        urls.join(blocked, ["host", "path"]).groupBy("component").agg(blocked_via)
    )
    with staged(blocked_components) as blocked_components:
        return materialize(
            components.join(blocked_components, "component").drop("component")
        )
