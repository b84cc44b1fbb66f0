"""Allow or block web pages using URL rules and link-based host reputation.

URLs that match a rule take its verdict. Those verdicts also identify seed hosts, whose trust and
distrust scores propagate over the link graph to classify the remaining URLs by host.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    when,
)

from skylattice.llm.columns import ascii_lower
from skylattice.llm.host_trust import propagate_trust
from skylattice.llm.hot_keys import GroupTable
from skylattice.plans.lineage import materialize_as_parquet

# Hostname keywords that indicate gambling, adult, pharmacy and spam sites.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"verdict must be 'allow' or 'block', not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; it is empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return ``src, dst`` edges from each page's host to the other hosts its ``html`` links to."""
    targets = array_distinct(regexp_extract_all("html", lit(_HREF_HOST_PATTERN)))
    return (
        pages.select(url_host(col("url")).alias("src"), explode(targets).alias("dst"))
        .withColumn("dst", ascii_lower(col("dst")))
        .filter("src != '' AND src != dst")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    min_distrust: float = 0.01,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, trust, distrust`` for each row of ``pages``.

    The longest matching rule applies, with block rules winning ties. If no rule matches, a page is
    blocked when its host's distrust is at least ``min_distrust`` and exceeds its trust. Distrust is
    floored at the host's exposure to blocked seeds, however many other hosts link to those seeds.

    A host is a blocked seed if rules block most of its pages or its name contains a blocked word.
    Otherwise it is a trusted seed if rules allow most of its pages. ``seeds`` can supply any number
    of additional ``host, trusted`` rows. Null or malformed URLs get an empty host and path and are
    allowed; null HTML yields no links. Page ids are passed through, including nulls and duplicates.
    """
    pages_with_rule = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    ).withColumn("fit", _longest_matching_rule(rules))
    host_stats = materialize_as_parquet(
        pages_with_rule.groupBy("host").agg(
            count("*").alias("pages"),
            expr("count_if(fit.verdict = 'allow') AS allowed"),
            expr("count_if(fit.verdict = 'block') AS blocked"),
        )
    )
    all_seeds = _label_seed_hosts(host_stats, blocked_words)
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select("host", "trusted"))
    scores = propagate_trust(extract_host_links(pages), all_seeds, with_exposure=True)
    scores = scores.selectExpr(
        "host", "trust", "greatest(distrust, exposure) AS distrust"
    )
    scored_hosts = (
        host_stats.select("host", "pages").join(scores, "host", "left").fillna(0.0)
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("fit.verdict", when(is_distrusted, "block").otherwise("allow"))
    return (
        GroupTable(scored_hosts, ["host"], "pages")
        .join(pages_with_rule, struct("page_id", "path"))
        .withColumn("verdict", verdict)
        .select("page_id", "host", "path", "fit.rule", "verdict", "trust", "distrust")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    ):
        is_match = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        rule_struct = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, rule_struct)
    return best_match


def _label_seed_hosts(host_stats: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    has_blocked_word = exists(
        split("host", "[^a-z]+"), lambda word: word.isin(*blocked_words)
    )
    is_trusted = when(has_blocked_word | expr("2 * blocked > pages"), False)
    is_trusted = is_trusted.when(expr("2 * allowed > pages"), True)
    return host_stats.select("host", is_trusted.alias("trusted"))
