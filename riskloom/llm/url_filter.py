"""Rule-based URL filtering that falls back to host reputation when no rule matches.

The rules also determine the seed hosts of the link graph. Trust propagates from allowed hosts along
outgoing links (Gyöngyi et al., 2004), and distrust from blocked hosts to hosts linking to them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from riskloom.llm.arrays import constant_array, bind_once
from riskloom.llm.documents import ascii_lower, pack_row, unpack_row
from riskloom.llm.graphs import personalised_pagerank
from riskloom.llm.joins import skew_aware_left_join
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class PropagationSettings:
    """Configuration for trust and distrust propagation.

    A host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust. A seed
    scores at least 1, and a host that is the only one linking to a blocked seed gets ``damping``.
    Propagation stops once the total residual is at most ``tolerance * min_distrust``, or
    ``tolerance`` times a single seed's score of 1 if ``min_distrust`` is not positive.
    """

    damping: float = 0.85
    tolerance: float = 0.001
    min_distrust: float = 0.1


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to ``(url, html)``.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is
    null and the host's reputation determines the verdict. A host is a trusted or blocked seed if
    the rules give that verdict to more than half of its pages. A host that is unreachable from any
    seed has zero distrust and is allowed.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. A page with
    null ``html`` has no links.
    """
    matched_df = pack_row(
        pages, host=_extract_host(), path=_extract_url_part(2)
    ).withColumn("rule", _match_url_rule(rules))
    seeds = (
        matched_df.groupBy("host")
        .agg(
            coalesce(_verdict_if_majority(ALLOW), _verdict_if_majority(BLOCK)).alias(
                "verdict"
            )
        )
        .filter("verdict IS NOT NULL")
    )
    reputation_df = materialize(
        compute_host_reputation(extract_host_links(pages), seeds, settings)
    )
    output_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": concat("rule.host", "rule.path"),
        "verdict": coalesce("rule.verdict", "verdict", lit(ALLOW)),
        "trust": coalesce("trust", lit(0.0)),
        "distrust": coalesce("distrust", lit(0.0)),
    }
    return unpack_row(
        skew_aware_left_join(matched_df, reputation_df, "host"), output_cols
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(source, target)`` links between hosts, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_HREF_HOST_PATTERN), 1))
    links = pages.select(
        _extract_host().alias("source"), explode(targets).alias("target")
    )
    links = links.withColumn("target", ascii_lower(col("target")))
    return links.filter("source != '' AND source != target").distinct()


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``(host, trust, distrust, verdict)`` for each host reachable from the seeds.

    ``seeds`` has the columns ``(host, verdict)``.
    """
    spark = links.sparkSession
    links, seeds = run_concurrently(
        spark, partial(materialize, links), partial(materialize, seeds)
    )
    tolerance = settings.tolerance * (
        settings.min_distrust if settings.min_distrust > 0 else 1
    )

    def propagate_scores(edges: DataFrame, verdict: str, score_col: str) -> DataFrame:
        seed_nodes_df = seeds.filter(col("verdict") == verdict).selectExpr(
            "host AS node"
        )
        ranks_df = personalised_pagerank(
            edges, seed_nodes_df, settings.damping, tolerance
        )
        return ranks_df.toDF("host", score_col)

    reversed_links = links.selectExpr("target AS source", "source AS target")
    trust_df, distrust_df = run_concurrently(
        spark,
        partial(propagate_scores, links, ALLOW, "trust"),
        partial(propagate_scores, reversed_links, BLOCK, "distrust"),
    )
    is_blocked = (col("distrust") >= settings.min_distrust) & (
        col("distrust") > col("trust")
    )
    scores_df = trust_df.join(distrust_df, "host", "full").fillna(0.0)
    return scores_df.withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))


def _match_url_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r.host)
    )
    candidates = constant_array(
        [rule._asdict() for rule in sorted_rules],
        "struct<verdict: string, host: string, path: string>",
    )

    def find_first_match(url: Column) -> Column:
        def matches_url(rule: Column) -> Column:
            host_matches = url["dotted"].endswith(concat(lit("."), rule["host"]))
            return host_matches & url["path"].startswith(rule["path"])

        return get(F.filter(candidates, matches_url), 0)

    return bind_once(
        struct(concat(lit("."), "host").alias("dotted"), "path"), find_first_match
    )


def _verdict_if_majority(verdict: str) -> Column:
    return when(2 * count_if(col("rule.verdict") == verdict) > count("*"), verdict)


def _extract_host() -> Column:
    return ascii_lower(_extract_url_part(1))


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
