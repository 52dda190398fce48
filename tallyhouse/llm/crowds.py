"""Split a skewed group of templated texts with exact prefix filtering on their rarest shared shingles.

Pages generated from one template collide in many LSH bands without being near-duplicates. Two sets with enough overlap
must share one of the rarest few elements of each; given that element, they must share one of the next few, and so on.
Texts are grouped by these prefixes, which are extended wherever a group is still large. Shingles that always co-occur,
such as those around a template slot, are collapsed into one weighted *token* so that each extension adds information.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import stage

_ROUNDING_TOLERANCE = 1e-9


def _with_shared_tokens(shingle_sets: DataFrame) -> DataFrame:
    """Return each node's set ``size`` and the ``tokens`` it shares with other nodes.

    Each token has a ``weight`` and, in ``left``, the cumulative weight of itself and the node's more frequent tokens.
    All tables here grow with the skewed group, so the joins always shuffle rather than broadcast.
    """
    postings = shingle_sets.select("node", F.explode("shingles").alias("token"))
    doc_freqs = postings.groupBy("token").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("who")
    )
    token_weights = doc_freqs.filter("holders > 1").groupBy("holders", "who")
    token_weights = token_weights.agg(
        F.min("token").alias("token"), F.count("*").alias("weight")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("token")
    )
    return (
        join_dimension(postings.hint("merge"), token_weights, "token", "inner")
        .withColumn("left", F.sum("weight").over(frequency_window))
        .groupBy("node")
        .agg(F.collect_list(F.struct("token", "weight", "left")).alias("tokens"))
        .join(
            shingle_sets.select(
                "node", "component", F.size("shingles").alias("size")
            ).hint("merge"),
            "node",
        )
    )


def _extend_prefixes(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Extend each prefix with each of its ``tokens`` that could be shared next, and bound the resulting overlap."""

    def is_candidate(token: Column) -> Column:
        can_meet_threshold = F.col("shared") + token[
            "left"
        ] + _ROUNDING_TOLERANCE >= threshold * F.col("size")
        return (token["left"] <= F.col("ahead")) & can_meet_threshold

    max_overlap = F.col("shared") + F.col("left")
    return (
        prefixes.withColumn("tokens", F.filter("tokens", is_candidate))
        .withColumn("choices", F.size("tokens"))
        .select("*", F.inline("tokens"))
        .select(
            F.col("group").alias("parent"),
            F.xxhash64("group", "token").alias("group"),
            "node",
            "component",
            "size",
            "choices",
            (F.col("shared") + F.col("weight")).alias("shared"),
            (F.col("left") - F.col("weight")).alias("ahead"),
            (
                max_overlap + _ROUNDING_TOLERANCE
                >= 2 * threshold / (1 + threshold) * F.col("size")
            ).alias("may_be_smaller"),
        )
    )


def _find_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Return groups that may contain a new edge, with their probe count (``visitors``) and comparison count (``work``).

    Each probe is compared with all members. A new edge has an endpoint outside the group's ``largest`` component and
    an endpoint that may be the smaller set. Probing with either kind of node is enough, so the rarer kind is used.
    """
    component_stats = prefixes.groupBy("parent", "group", "component").agg(
        F.count("*").alias("members"),
        F.count_if("may_be_smaller").alias("smaller"),
        F.max("choices").alias("choices"),
        F.min(F.struct("size", "node")).alias("smallest"),
    )
    num_members = F.sum("members")
    num_outside_largest = F.sum("members") - F.max("members")
    num_probes = F.least(num_outside_largest, F.sum("smaller"))
    groups = component_stats.groupBy("parent", "group").agg(
        num_probes.alias("visitors"),
        (num_probes * num_members).alias("work"),
        F.when(
            num_probes == num_outside_largest,
            F.max(F.struct("members", "component"))["component"],
        ).alias("largest"),
        F.max("choices").alias("most_choices"),
        F.min("smallest").alias("smallest"),
    )
    return groups.filter("visitors > 0")


@dataclass(frozen=True)
class SkewedGroupSplit:
    """The ``members`` still to be compared (``group, node, visits``) and the confirmed ``links`` (``node, root``).

    Every edge between two components is either implied by ``links`` or connects a probe (a row with ``visits`` set)
    to a member of the same group.
    """

    members: DataFrame
    links: DataFrame


def split_skewed_group(
    shingle_sets: DataFrame, threshold: float, baseline_cost: int, few: int
) -> SkewedGroupSplit | None:
    """Regroup ``node, component, shingles`` rows to find all edges in at most ``baseline_cost / 2`` comparisons.

    Returns None if the first split does not achieve that. A group is split further while its probe count exceeds both
    ``few`` and every member's number of candidate tokens, and the split at least halves its comparison count.
    """
    nodes = stage(_with_shared_tokens(shingle_sets))
    tokens = nodes.select("node", "tokens").hint("merge")
    empty_prefix = {
        "group": F.lit(0).cast("bigint"),
        "shared": F.lit(0),
        "ahead": F.col("size"),
    }
    prefixes = stage(_extend_prefixes(nodes.withColumns(empty_prefix), threshold))
    groups = stage(_find_candidate_groups(prefixes))
    if 2 * (groups.agg(F.sum("work")).first()[0] or 0) > baseline_cost:
        return None

    # Two sets that share only a prefix never appear together in a child group. If the prefix alone meets the
    # threshold for that pair, it also links both to the group's smallest set.
    meets_threshold = F.col("shared") + _ROUNDING_TOLERANCE >= threshold / (
        1 + threshold
    ) * F.expr("size + smallest.size")
    is_probe = F.coalesce(
        F.col("component") != F.col("largest"), "may_be_smaller"
    ).alias("visits")
    members, edges = [], []
    while not (members and groups.isEmpty()):
        candidates = prefixes.join(groups.drop("parent").hint("merge"), "group")
        edges.append(
            candidates.filter(meets_threshold).select(
                "node", F.col("smallest.node").alias("root")
            )
        )
        is_large = F.col("visitors") > F.greatest("most_choices", F.lit(few))
        prefixes = stage(
            _extend_prefixes(
                candidates.filter(is_large).join(tokens, "node"), threshold
            )
        )
        child_groups = stage(_find_candidate_groups(prefixes))
        split_costs = child_groups.groupBy(F.col("parent").alias("group")).agg(
            F.sum("work").alias("work_after")
        )
        should_split = is_large & (2 * F.zeroifnull("work_after") <= F.col("work"))
        split_groups = stage(
            groups.join(split_costs, "group", "left")
            .filter(should_split)
            .select("group")
        )
        members.append(
            candidates.join(split_groups, "group", "left_anti").select(
                "group", "node", is_probe
            )
        )
        groups = child_groups.join(
            split_groups.withColumnRenamed("group", "parent"), "parent", "left_semi"
        )
    return SkewedGroupSplit(union_all(members), union_all(edges))
