"""URL filtering based on allow/block rules and host reputation, implemented entirely with DataFrame operations.

Matching rules take precedence. The remaining pages are classified by two personalised PageRanks on the host link graph.
Trust propagates forward from trusted seeds, because good hosts rarely link to bad ones (TrustRank: Gyöngyi,
Garcia-Molina and Pedersen, 2004). Distrust propagates backward from blocked seeds, because hosts that link to bad ones
are rarely good (Anti-TrustRank: Krishnan and Raj, 2006).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    when,
    zeroifnull,
)

from keyloom.llm.documents import ascii_lower
from keyloom.operators.joins import lookup_join
from keyloom.plans.lineage import Snapshot, leaves_only_result

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy spam or advertising sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Relative error at which a score whose bounds still straddle a threshold is treated as a tie.
_TIE_TOLERANCE = 1e-9

_HREF_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule matching a lower-case ``host``, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and host blocking thresholds.

    Each step propagates the previous step's score increment, scaled by ``damping``. A pass runs ``steps_per_pass``
    steps and is then materialised. Iteration stops once the residual cannot change any verdict, nor any host's scores
    by more than ``tolerance`` times the larger of their sum and ``min_distrust``. Each seed has unit weight, so scores
    don't shrink as the graph grows, and a host's verdict is independent of seeds that cannot reach it.

    A host is blocked if its distrust is at least ``min_distrust`` and makes up at least ``min_distrust_share`` of its
    combined trust and distrust.
    """

    damping: float = 0.85
    tolerance: float = 0.001
    min_distrust: float = 0.001
    min_distrust_share: float = 0.5
    steps_per_pass: int = 6

    def __post_init__(self):
        if (
            not 0 <= self.damping < 1
            or min(self.tolerance, self.min_distrust, self.steps_per_pass) <= 0
        ):
            raise ValueError(f"{self} would never settle")

    def blocks(self, trust: Column, distrust: Column) -> Column:
        """Return whether a host with these scores is blocked."""
        return distrust >= greatest(
            lit(self.min_distrust), (trust + distrust) * self.min_distrust_share
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Assign a ``verdict`` to ``pages`` (``page_id``, ``url``, ``html``) by rule, falling back to the host's verdict.

    Also returns the URL's ``host`` and ``path``, the longest matching ``rule``, and the host's ``trust`` and
    ``distrust``. Block rules take precedence over allow rules of equal length. ``seeds`` has ``host`` and ``verdict``
    columns and defaults to the output of :func:`derive_seed_hosts`.

    There is one output row per input row, including duplicates and rows with a null ``page_id``, so empty input gives
    empty output. Other columns are ignored. A URL that is null or lacks ``://`` gets an empty host and path, is
    excluded from the graph and is allowed. Null or empty HTML yields no links, and long HTML is not truncated.
    """
    rule_results = apply_rules(pages, rules)
    hosts = rank_hosts(
        extract_host_links(pages),
        derive_seed_hosts(rule_results) if seeds is None else seeds,
        propagation,
    )
    return lookup_join(
        rule_results, hosts.withColumnRenamed("verdict", "host_verdict"), "host", "left"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", "host_verdict", lit(ALLOW)).alias("verdict"),
        *(
            coalesce(score_col, lit(0.0)).alias(score_col)
            for score_col in ("trust", "distrust")
        ),
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each page's ``host``, ``path``, best matching ``rule`` and ``verdict`` (both null if no rule matches)."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule cannot {', '.join(sorted(invalid_verdicts))}")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    match_exprs = (
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    )
    decision = coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_df = pages.select(
        "page_id",
        _extract_host().alias("host"),
        _extract_url_part(r"://[^/?#]*([^?#]*)").alias("path"),
    )
    return parsed_df.withColumn("decision", decision).select(
        *parsed_df.columns, "decision.*"
    )


def derive_seed_hosts(
    rule_results: DataFrame, blocked_words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Return hosts whose name contains a blocked word or where most pages get the same verdict from the rules."""

    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words))
    )
    verdict = when(has_blocked_word | has_majority(BLOCK), BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    return rule_results.groupBy("host").agg(verdict.alias("verdict")).dropna()


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``src``, ``dst``) edges of the host link graph, excluding self-links."""
    target_hosts = array_distinct(
        regexp_extract_all("html", lit(_HREF_HOST_PATTERN), 1)
    )
    links = pages.select(
        _extract_host().alias("src"), explode(target_hosts).alias("dst")
    )
    return (
        links.withColumn("dst", ascii_lower("dst"))
        .filter("src <> '' AND src <> dst")
        .distinct()
    )


@leaves_only_result
def rank_hosts(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``verdict`` for every ``host`` reachable from a seed via ``links``.

    Seeds keep their own verdict, and a seed listed with both verdicts is blocked. Both scores propagate in the same
    passes. Each pass replaces a single state table, so disk usage doesn't grow and losing an executor costs only part
    of a pass. A high-degree host's edges are distributed across tasks, and its incoming scores are pre-aggregated in
    each task.
    """
    edges = links.selectExpr(
        f"stack(2, '{ALLOW}', src, dst, '{BLOCK}', dst, src) AS (verdict, host, receiver)"
    ).dropna()
    degrees = edges.groupBy("host", "verdict").agg(count("*").alias("degree"))
    edges = Snapshot(lookup_join(edges, degrees, ["host", "verdict"]))

    seeds = seeds.filter(isnotnull("host") & col("verdict").isin(ALLOW, BLOCK))
    seeds = Snapshot(seeds.groupBy("host").agg(F.max("verdict").alias("verdict"))).rows
    hosts = _propagate_until_converged(
        edges, seeds.withColumn("gain", lit(1.0 - propagation.damping)), propagation
    )
    score_verdict = when(
        propagation.blocks(col("trust"), col("distrust")), BLOCK
    ).otherwise(ALLOW)
    verdict = coalesce("verdict", score_verdict).alias("verdict")
    return hosts.join(seeds, "host", "left").select(
        "host", "trust", "distrust", verdict
    )


def _propagate_until_converged(
    edges: Snapshot, initial_df: DataFrame, propagation: PropagationConfig
) -> DataFrame:
    """Propagate scores along the edges until convergence.

    The state holds each host's cumulative ``score`` and its ``gain`` (score increment) from the last pass. Each pass
    propagates the previous gains to compute the next ones.
    """

    def propagate(gains: DataFrame) -> DataFrame:
        contribution = propagation.damping * col("gain") / col("degree")
        return (
            lookup_join(edges.rows, gains, ["host", "verdict"])
            .select("receiver", "verdict", contribution)
            .toDF(*initial_df.columns)
        )

    def sum_by_host(df: DataFrame) -> DataFrame:
        totals = (zeroifnull(F.sum(name)).alias(name) for name in df.columns[2:])
        return df.groupBy("host", "verdict").agg(*totals)

    if not edges.count:
        return _scores_by_host(initial_df, col("gain"), lit(0.0))
    gains = initial_df
    for _ in range(propagation.steps_per_pass - 1):
        gains = sum_by_host(initial_df.union(propagate(gains)))
    state = Snapshot(gains.withColumn("score", col("gain")))

    ratio = expr(
        "CASE WHEN earlier > 0 THEN gain / earlier WHEN gain > 0 THEN double('inf') END"
    )
    while True:
        gains = state.rows.filter("gain > 0").select(*initial_df.columns)
        for _ in range(propagation.steps_per_pass - 1):
            gains = sum_by_host(propagate(gains))
        current_df = state.rows.selectExpr(
            "host", "verdict", "gain AS earlier", "score"
        )
        incoming_df = propagate(gains).withColumn("score", col("gain"))
        updated_df = sum_by_host(
            current_df.unionByName(incoming_df, allowMissingColumns=True)
        )
        prev_state = state
        state = Snapshot(
            updated_df, moving=F.sum("gain"), slowest=F.max(ratio), fastest=F.min(ratio)
        )
        prev_state.discard()
        hosts = _extrapolate_scores(state, propagation)
        if hosts.filter(_is_unconverged(propagation)).isEmpty():
            return hosts


def _extrapolate_scores(state: Snapshot, propagation: PropagationConfig) -> DataFrame:
    """Return a lower bound on each host's converged scores, along with the maximum remaining error.

    The minimum and maximum gain ratios of the last pass also bound those of every later pass, so each host's remaining
    gain lies between two geometric series. It is also capped by the total remaining gain across all hosts.
    """

    def geometric_sum(ratio: float) -> float:
        return ratio / (1 - ratio)

    total_gain, max_ratio, min_ratio = (
        state.measures[name] or 0.0 for name in ("moving", "slowest", "fastest")
    )
    lower = col("gain") * geometric_sum(min_ratio)
    upper = lit(
        total_gain * geometric_sum(propagation.damping**propagation.steps_per_pass)
    )
    if max_ratio < 1:
        upper = least(upper, col("gain") * geometric_sum(max_ratio))
    return _scores_by_host(
        state.rows,
        col("score") + lower,
        greatest(upper - lower, lit(0.0)),
        max_ratio >= 1,
    )


def _scores_by_host(
    scores_df: DataFrame, score: Column, error: Column, is_spreading: bool = False
) -> DataFrame:
    def sum_scores(verdict: str) -> Column:
        return F.sum(when(col("verdict") == verdict, score).otherwise(0.0))

    hosts = scores_df.groupBy("host").agg(
        sum_scores(ALLOW).alias("trust"),
        sum_scores(BLOCK).alias("distrust"),
        F.max(error).alias("error"),
    )
    return hosts.withColumn("is_spreading", lit(is_spreading))


def _is_unconverged(propagation: PropagationConfig) -> Column:
    """Return whether a host's error bound exceeds the convergence tolerance.

    While scores are still spreading, the error must also be small enough for hosts that haven't been reached yet.
    """
    trust, distrust, error = map(col, ("trust", "distrust", "error"))
    scale = greatest(
        when(~col("is_spreading"), trust + distrust), lit(propagation.min_distrust)
    )
    is_ambiguous = propagation.blocks(trust + error, distrust) != propagation.blocks(
        trust, distrust + error
    )
    return error > scale * when(is_ambiguous, _TIE_TOLERANCE).otherwise(
        propagation.tolerance
    )


def _extract_host() -> Column:
    return ascii_lower(_extract_url_part(r"://([^/?#]*)"))


def _extract_url_part(pattern: str) -> Column:
    return regexp_extract(coalesce("url", lit("")), pattern, 1)
