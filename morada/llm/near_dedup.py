"""Cluster near duplicates: MinHash LSH generates candidate pairs, odd sketches filter them, and exact Jaccard verifies them.

Documents with the same shingle set share one node. Buckets are never expanded into all pairs. Members
are compared only with the bucket's most representative node, which resolves almost every bucket. If a bucket
still spans several components, an exact prefix filter on rare shingles finds the pairs that could merge them.
Texts from one template have no rare shingles, so they are banded again without the template (see `templates`).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    to_named_columns,
)
from morada.llm.batches import map_rows, map_slices, get_texts
from morada.llm.components import connected_components, with_roots
from morada.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, NULL_ID_RANK, select_with_key
from morada.llm.sketches import SKETCH_SCHEMA, Sketcher, estimate_similarity
from morada.llm.templates import bucket_remainders, compute_template_remainders
from morada.operators.joins import attach, join_with_key_counts, salted_join
from morada.operators.partitioning import repartition_by_keys
from morada.sources.tables import stage

# A shingle is a hot key if it would join more than HOT_SHINGLE_GROUPS components. A node is skewed if its hot
# shingles would match more than SKEW_PAIR_THRESHOLD components, the row cost of banding its template remainder.
HOT_SHINGLE_GROUPS = 64
SKEW_PAIR_THRESHOLD = 4096


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    seed: int = 0,
    form_of: str = "NULL",
) -> DataFrame:
    """Cluster documents that are directly or transitively linked by a Jaccard similarity of at least `percent`.

    Returns each row's key, `doc_id`, `n_shingles`, `component_id` (the minimum id in its component), `keeper` (the
    key of the component's first document) and `kept`, which is true for that document. Edges are verified on the
    full sets of hashed shingles. The false negative rate at the threshold is about 1 in 400,000, or at most
    1 in 10,000 among texts from one template, and far lower for more similar pairs.

    Rows for which the SQL expression `form_of` gives the same integer are known variants of one text. Buckets
    that contain only such variants are skipped, so the edge between them may be omitted.

    Null and blank texts have no shingles and match nothing. Rows with the same id and text count as one
    document and get the same result. Null ids sort last, and texts that share an id are ordered by
    hash. Empty input returns no rows, and other columns are ignored.
    """
    sketcher = Sketcher(percent, shingle_words, seed)
    texts = select_with_key(docs, "text", f"bigint({form_of}) AS form_of")

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        return {
            name: batch[name] for name in (*KEY_COLUMNS, "form_of")
        } | sketcher.sketch(get_texts(batch))

    sketches = stage(
        map_slices(
            texts, sketch_batch, f"{KEY_SCHEMA}, form_of bigint, {SKETCH_SCHEMA}"
        )
    )
    node_aggs = to_named_columns(
        document=f"min(struct({comma_separated(KEY_COLUMNS)}))",
        copies="count(*)",
        form_of="if(count(*) = 1, first(form_of), NULL)",
        bands="first(bands)",
        parity="first(parity)",
    )
    nodes = sketches.where("n_shingles > 0").groupBy("set_digest").agg(*node_aggs)
    nodes = stage(with_columns(nodes, node="monotonically_increasing_id()"))

    members = _find_shared_bucket_members(nodes)
    verifier = _PairVerifier(
        sketcher, _build_shingle_sets(texts, nodes, members, sketcher)
    )
    leader_pairs = stage(
        members.where("node != leader")
        .selectExpr("node AS a", "leader AS b", "standing")
        .distinct()
    )
    # Checking each node's top-scoring leader first merges most components and avoids comparisons within them.
    roots = connected_components(
        verifier.links(
            leader_pairs.groupBy("a").agg(
                *to_named_columns(b="max_by(b, struct(standing, b))")
            )
        )
    )
    for get_candidate_pairs in (
        lambda: with_roots(leader_pairs, roots, root_a="a", root_b="b").where(
            "root_a != root_b"
        ),
        lambda: _find_cross_group_candidates(
            _find_unresolved_nodes(members, roots), verifier.sets, percent
        ),
    ):
        new_edges = verifier.links(get_candidate_pairs())
        if not new_edges.isEmpty():
            merged_roots = connected_components(
                with_roots(new_edges, roots, a="a", b="b")
            )
            roots = stage(
                merged_roots.unionByName(with_roots(roots, merged_roots, root="root"))
            )
    return _build_dedup_results(sketches, nodes, roots)


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs. `sets` has the `parity` and `shingles` of every `node` that shares a bucket."""

    sketcher: Sketcher
    sets: DataFrame

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs `a`, `b` that meet the threshold, prefiltering by odd sketch before comparing full sets."""
        overlap_expr = "size(array_intersect(of_a, of_b))"
        percent = self.sketcher.percent
        pairs = stage(
            pairs.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
        )
        for column, predicate in (
            (
                "parity",
                f"{estimate_similarity('of_a', 'of_b')} >= {literal(self.sketcher.least_estimate)}",
            ),
            (
                "shingles",
                f"{100 + percent}L * {overlap_expr} >= {percent}L * (size(of_a) + size(of_b))",
            ),
        ):
            if not pairs.isEmpty():
                pairs = stage(
                    self._with_both(pairs, column).where(predicate).select("a", "b")
                )
        return pairs

    def _with_both(self, pairs: DataFrame, column: str) -> DataFrame:
        """Look up `column` for each endpoint separately, so that a high-degree node's pairs are spread across tasks."""
        endpoints = pairs.selectExpr("a", "b", "explode(array(a, b)) AS node")
        node_values = attach(
            self.sets.select("node", column),
            endpoints.select("node"),
            ["node"],
            ["node"],
            "left_semi",
        )
        endpoint_aggs = to_named_columns(
            **{
                f"of_{side}": f"first({column}) FILTER (WHERE node = {side})"
                for side in "ab"
            }
        )
        return (
            salted_join(endpoints, node_values, ["node"], ["a", "b"], "inner")
            .groupBy("a", "b")
            .agg(*endpoint_aggs)
        )


def _find_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return a row per `node` in each multi-node `bucket`, with the bucket's `leader` and the leader's `standing`.

    `standing` scores a node by its LSH collisions across all bands. The original of many edited copies
    scores highest, and it is also the node that those copies are most likely to match.
    """
    node_buckets = nodes.selectExpr("node", "explode(bands) AS bucket")
    variant_groups = nodes.where("form_of IS NOT NULL").groupBy("form_of")
    text_bands = variant_groups.agg(
        *to_named_columns(bands="array_distinct(flatten(collect_list(bands)))")
    )
    text_bands = text_bands.select("bands").union(
        nodes.where("form_of IS NULL").select("bands")
    )
    buckets = text_bands.selectExpr("explode(bands) AS bucket").groupBy("bucket")
    shared_buckets = stage(
        buckets.agg(*to_named_columns(size="count(*)")).where("size > 1")
    )
    members = join_with_key_counts(
        node_buckets, shared_buckets, ["bucket"], ["node"], "size"
    )
    members = stage(
        members.selectExpr(
            "bucket", "node", "sum(size - 1) OVER (PARTITION BY node) AS standing"
        )
    )
    leader_aggs = to_named_columns(
        leader="max_by(node, struct(standing, node))",
        standing="max(standing)",
        size="count(*)",
    )
    leaders = stage(members.groupBy("bucket").agg(*leader_aggs))
    return stage(
        join_with_key_counts(
            members.drop("standing"), leaders, ["bucket"], ["node"], "size"
        )
    )


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Recompute shingles for the texts that share a bucket; storing every set would take more space than the corpus."""
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    candidate_texts = attach(
        texts,
        stage(candidate_nodes.select("document.*", "node", "parity")),
        KEY_COLUMNS,
        KEY_COLUMNS,
    )
    deduplicated_texts = repartition_by_keys(
        candidate_texts.select("node", "parity", "text"), ["node"]
    ).dropDuplicates(["node"])
    schema = "node bigint, parity array<bigint>, shingles array<bigint>"
    return stage(
        map_rows(
            deduplicated_texts,
            lambda row: {"shingles": sketcher.shingles(row["text"]).view(np.int64)},
            schema,
        )
    )


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each `node`, with its `root`, that shares a bucket with a not yet compared node of another component."""
    non_leaders = with_roots(
        members.where("size > 2 AND node != leader").select("bucket", "node"),
        roots,
        root="node",
    )
    buckets = non_leaders.groupBy("bucket").agg(
        *to_named_columns(size="count(*)", mixed="min(root) < max(root)")
    )
    unresolved_members = join_with_key_counts(
        non_leaders, stage(buckets.where("mixed")), ["bucket"], ["node"], "size"
    )
    return stage(unresolved_members.select("node", "root").distinct())


def _find_cross_group_candidates(
    unresolved_nodes: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return all cross-component candidate pairs among these nodes, using prefix and positional filtering.

    Shingles that occur in several components are ordered by ascending frequency. Two nodes can overlap only
    from their first shared shingle onward, which gives an upper bound (`reach`) on the set size of a match.
    Texts that share only a common passage or footer are therefore never paired. See Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    if unresolved_nodes.isEmpty():
        return unresolved_nodes.selectExpr("node AS a", "root AS b")
    postings = attach(shingle_sets, unresolved_nodes, ["node"], ["node"])
    postings = postings.selectExpr(
        "node", "root", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_counts = postings.groupBy("shingle").agg(
        *to_named_columns(holders="count(*)", mixed="min(root) < max(root)")
    )
    shared_postings = join_with_key_counts(
        postings,
        stage(shingle_counts.where("mixed").drop("mixed")),
        ["shingle"],
        ["node"],
        "holders",
    )
    suffix_length_expr = (
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle)"
    )
    bounded_postings = with_columns(
        shared_postings,
        reach=f"{100 + percent}L * {suffix_length_expr} div {percent} - size",
    )
    prefixes = stage(
        bounded_postings.where(f"100 * reach >= {percent}L * size").drop("holders")
    )
    prefixes_by_shingle = prefixes.where("reach >= size").groupBy("shingle")
    hot_shingles = prefixes_by_shingle.agg(
        *to_named_columns(groups="count(DISTINCT root)", relative="min(node)")
    )
    hot_shingles = stage(hot_shingles.where(f"groups > {HOT_SHINGLE_GROUPS}"))
    hot_postings = with_columns(
        attach(prefixes, hot_shingles, ["shingle"], ["node"]),
        met="sum(groups) OVER (PARTITION BY node)",
    )
    skewed_postings = hot_postings.where(f"met > {SKEW_PAIR_THRESHOLD}").select(
        "node", "root", "shingle", "relative"
    )
    if hot_shingles.isEmpty() or (skewed_postings := stage(skewed_postings)).isEmpty():
        return _join_on_shingle(prefixes, prefixes)

    remainders = compute_template_remainders(skewed_postings, shingle_sets, percent)
    template_postings = skewed_postings.join(remainders, "node", "left_semi")
    banded, unbanded = (
        stage(prefixes.join(template_postings, ["node", "shingle"], how))
        for how in ("left_semi", "left_anti")
    )
    buckets = bucket_remainders(remainders).selectExpr(
        "node", "root", "bucket AS shingle", "0 AS size", "0 AS reach"
    )
    # LSH replaces the exact join only for two banded nodes that share a hot shingle, and hence a template family.
    return (
        _join_on_shingle(unbanded, prefixes)
        .union(_join_on_shingle(banded, unbanded))
        .union(_join_on_shingle(buckets, buckets))
    )


def _join_on_shingle(probe_postings: DataFrame, index_postings: DataFrame) -> DataFrame:
    """Join postings on `shingle`, returning the cross-component node pairs that satisfy the size bounds (`reach`)."""
    index_prefixes = index_postings.where("reach >= size").selectExpr(
        "shingle",
        "root AS other_root",
        "node AS other",
        "size AS other_size",
        "reach AS other_reach",
    )

    # Join against per-component aggregates first, so that pairs within a component are never generated.
    pair_filter = """root != other_root AND other_size <= least(size, reach) AND size <= other_reach
        AND (other_size < size OR other_root < root)"""
    bound_aggs = to_named_columns(
        other_size="min(other_size)", other_reach="max(other_reach)"
    )
    component_bounds = index_prefixes.groupBy("shingle", "other_root").agg(*bound_aggs)
    component_matches = (
        salted_join(probe_postings, component_bounds, ["shingle"], ["node"], "inner")
        .where(pair_filter)
        .drop("other_size", "other_reach")
    )
    pairs = salted_join(
        index_prefixes,
        stage(component_matches),
        ["shingle", "other_root"],
        ["other"],
        "inner",
    ).where(pair_filter)
    return pairs.selectExpr("node AS a", "other AS b")


def _build_dedup_results(
    sketches: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    labeled_nodes = with_roots(
        nodes.select("node", "set_digest", "document", "copies"), roots, root="node"
    )
    canonical_docs = stage(
        labeled_nodes.groupBy("root").agg(
            *to_named_columns(keeper="min(document)", nodes="count(*)")
        )
    )
    canonical_by_digest = stage(
        join_with_key_counts(
            labeled_nodes, canonical_docs, ["root"], ["node"], "nodes"
        ).select("set_digest", "copies", "keeper")
    )
    docs = sketches.select("set_digest", *KEY_COLUMNS, "n_shingles")
    doc_key_expr = f"struct({comma_separated(KEY_COLUMNS)})"
    clustered_docs = join_with_key_counts(
        docs.where("n_shingles > 0"),
        canonical_by_digest,
        ["set_digest"],
        KEY_COLUMNS,
        "copies",
    ).drop("copies")
    return clustered_docs.unionByName(
        with_columns(docs.where("n_shingles = 0"), keeper=doc_key_expr)
    ).selectExpr(
        *KEY_COLUMNS,
        f"nullif(doc_rank, {literal(NULL_ID_RANK)}) AS doc_id",
        "n_shingles",
        f"nullif(keeper.doc_rank, {literal(NULL_ID_RANK)}) AS component_id",
        "keeper",
        f"keeper = {doc_key_expr} AS kept",
    )
