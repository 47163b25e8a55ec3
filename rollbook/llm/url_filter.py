"""Classify URLs with allow and block rules, falling back to host reputation in the link graph.

Trust propagates forward from allowed hosts (Gyöngyi, Garcia-Molina and Pedersen, VLDB 2004). Distrust
propagates backward from blocked hosts, since a host controls its outbound links but not its inbound links.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frames import union_all
from rollbook.operators.skew import HotKeys, skew_aware_join, repeated_join
from rollbook.sources.scratch import materialize, materialize_with_metrics, release

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"a rule must {ALLOW} or {BLOCK} a host")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` per input row.

    The longest rule matching the ``url`` applies, and block rules win ties. If no rule matches, the page is
    blocked when its host's distrust exceeds its trust by more than ``threshold``. A host's seed scores are the
    fractions of its pages that the rules allow and block; uncrawled link targets are scored by their root path.
    ``seeds`` can supply any number of additional ``host``, ``trust`` and ``distrust`` rows.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Links are extracted from the
    full ``html``; null yields no links. Duplicate rows and null IDs are classified like any other row.
    Empty input returns an empty result, and other columns are ignored.
    """
    urls = materialize(
        _with_matching_rule(pages.select("page_id", *_extract_host_and_path()), rules)
    )
    links = materialize(extract_host_links(pages))
    crawled = _compute_seed_scores(urls)
    uncrawled = (
        links.select(F.col("target").alias("host"))
        .distinct()
        .join(crawled, "host", "left_anti")
    )
    rule_seeds = [
        crawled,
        _compute_seed_scores(
            _with_matching_rule(uncrawled.withColumn("path", F.lit("/")), rules)
        ),
    ]
    reputation = compute_host_reputation(
        links, union_all(rule_seeds if seeds is None else [*rule_seeds, seeds])
    )
    release(links)

    fallback_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("verdict", fallback_verdict).alias("verdict")
    scored_urls = skew_aware_join(urls, reputation, "host")
    return scored_urls.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct ``source`` to ``target`` host links, excluding relative and other same-host links."""
    targets = F.array_distinct(
        F.regexp_extract_all(F.col("html").cast("string"), F.lit(_LINKED_HOST_PATTERN))
    )
    links = pages.select(
        _extract_host_and_path()[0].alias("source"),
        F.explode_outer(targets).alias("target"),
    )
    links = links.withColumn("target", _lowercase_host(F.col("target")))
    return links.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    ).distinct()


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_steps: int | None = None,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` per ``host`` with personalised PageRank on the forward and reverse graphs.

    ``links`` should be materialized. Scores use the same scale as the seeds, so a host that receives no
    contributions keeps its seed score. Each iteration propagates the residual received in the previous one,
    until no host has more than ``tolerance`` left to propagate; damping guarantees convergence. If
    ``max_steps`` is reached first, a warning reports the largest remaining residual.
    """
    if max_steps is None and not (damping < 1 and tolerance > 0):
        raise ValueError(
            "without max_steps, the damping must be below 1 and the tolerance above 0"
        )

    def make_node(score: str, host_col: str) -> Column:
        return F.struct(F.lit(score).alias("score"), F.col(host_col).alias("host"))

    # Propagate both scores together, on two copies of the graph with opposite edge directions.
    directions = [("trust", "source", "target"), ("distrust", "target", "source")]
    edges = links.select(
        F.inline(
            F.array(
                *(
                    make_node(score, src).withField("next", F.col(dst))
                    for score, src, dst in directions
                )
            )
        )
    )
    seed_nodes = [
        make_node(score, "host").withField("fresh", F.col(score).cast("double"))
        for score, _, _ in directions
    ]
    messages = seeds.select(F.inline(F.array(*seed_nodes)))
    nodes = (
        edges.groupBy("score", "host")
        .agg(F.count("*").alias("degree"))
        .withColumn("total", F.lit(0.0))
    )

    def update_scores(nodes: DataFrame, messages: DataFrame) -> tuple[DataFrame, float]:
        total, residual = (
            F.coalesce(F.sum(name), F.lit(0.0)) for name in ("total", "fresh")
        )
        merged = union_all([nodes.drop("fresh"), messages]).groupBy("score", "host")
        merged = merged.agg(
            F.max("degree").alias("degree"),
            (total + residual).alias("total"),
            residual.alias("fresh"),
        )
        updated, metrics = materialize_with_metrics(
            merged, waiting=F.max(F.when(F.col("degree") > 0, F.col("fresh")))
        )
        return updated, metrics["waiting"] or 0.0

    nodes, max_residual = update_scores(nodes, messages)
    with repeated_join(
        edges, ["score", "host"], HotKeys.find(edges, "host")
    ) as join_edges:
        steps = 0
        while max_residual > tolerance and (max_steps is None or steps < max_steps):
            contribution = (damping * F.col("fresh") / F.col("degree")).alias("fresh")
            outgoing = join_edges(
                nodes.filter(F.col("fresh") > 0).select("score", "host", contribution)
            )
            previous_nodes = nodes
            nodes, max_residual = update_scores(
                nodes, outgoing.select("score", F.col("next").alias("host"), "fresh")
            )
            release(previous_nodes)
            steps += 1
    if max_residual > tolerance:
        warnings.warn(
            f"stopped after {steps} steps, while a host still had {max_residual:.3g} to pass on",
            stacklevel=2,
        )
    scores = (
        F.sum(F.when(F.col("score") == score, F.col("total")).otherwise(0)).alias(score)
        for score, _, _ in directions
    )
    return materialize(nodes.groupBy("host").agg(*scores))


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _extract_host_and_path() -> list[Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [_lowercase_host(host).alias("host"), path.alias("path")]


def _with_matching_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the best-matching ``rule`` for each ``host`` and ``path``, and its ``verdict``; both null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule string, verdict string>")
    )
    return urls.withColumn("outcome", best_match).select(*urls.columns, "outcome.*")


def _compute_seed_scores(urls: DataFrame) -> DataFrame:
    trust, distrust = (
        F.count_if(F.col("verdict") == verdict) / F.count("*")
        for verdict in (ALLOW, BLOCK)
    )
    return urls.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust"))
