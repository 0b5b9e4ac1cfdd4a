"""Find near-duplicate candidate pairs among texts generated from the same template.

Such texts are fairly similar and have no rare shingles, so both MinHash LSH and prefix filtering pair up
nearly all of them. Once the template's shingles are removed, unrelated texts have little in common, while
near duplicates differ by no more than before. LSH is rerun on these remainders at the implied similarity
threshold. Larger families get more bands and more rows per band, which makes false positives rarer.
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from morada.functions.sql import with_columns, literal, to_named_columns
from morada.llm.batches import GOLDEN_GAMMA, map_rows, mix64
from morada.llm.components import connected_components, with_roots
from morada.operators.joins import attach, join_with_key_counts
from morada.operators.partitioning import repartition_by_keys
from morada.sources.tables import stage

MAX_MISS_RATE = 1e-4
MIN_SIMILARITY = 0.2
# A family's band limit is this times the fourth root of its size, which balances row count against pair count.
BAND_BUDGET = 1280
BAND_BATCH_SIZE = 256
SHINGLE_BATCH_SIZE = 256


def compute_template_remainders(
    edges: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return each `node` and `root` eligible for banding, with its `family`, `remainder`, `similarity` and `members`.

    Each row of `edges` connects a node to a `relative`, and a family is a connected component. Its template is the
    set of shingles found in most members. The family's similarity is a lower bound on the remainder similarity of
    any two near-duplicate members. Nodes that are almost entirely template would push it toward 0, so they are excluded.
    """
    components = connected_components(edges.selectExpr("node AS a", "relative AS b"))
    nodes = stage(
        with_roots(edges.select("node", "root").distinct(), components, family="node")
    )
    family_sizes = stage(
        nodes.groupBy("family").agg(*to_named_columns(members="count(*)"))
    )
    node_shingles = attach(
        shingle_sets,
        stage(
            join_with_key_counts(nodes, family_sizes, ["family"], ["node"], "members")
        ),
        ["node"],
        ["node"],
    )
    node_shingles = with_columns(
        node_shingles, size="size(shingles)", shingle="explode(shingles)"
    )
    template = (
        node_shingles.groupBy("family", "shingle", "members")
        .count()
        .where("2 * count > members")
    )
    non_template = attach(
        node_shingles,
        stage(template.select("family", "shingle")),
        ["family", "shingle"],
        ["node"],
        "left_anti",
    )
    remainders = non_template.groupBy("node", "root", "family", "size").agg(
        *to_named_columns(remainder="collect_list(shingle)")
    )

    max_difference = f"{literal((100 - percent) / (100 + percent))} * size"
    with_bounds = with_columns(
        remainders,
        bound=f"(size(remainder) - {max_difference}) / (size(remainder) + {max_difference})",
    )
    eligible = stage(with_bounds.where(f"bound >= {MIN_SIMILARITY}"))
    families = stage(
        eligible.groupBy("family").agg(
            *to_named_columns(similarity="min(bound)", members="count(*)")
        )
    )
    return stage(
        join_with_key_counts(eligible, families, ["family"], ["node"], "members").drop(
            "size", "bound"
        )
    )


def bucket_remainders(remainders: DataFrame) -> DataFrame:
    """Return the `node`, `root` and `bucket` rows of every LSH bucket that contains more than one root."""

    def plan_bands(row: dict) -> dict:
        band_rows, num_bands = choose_band_shape(row["similarity"], row["members"])
        return {"rows": band_rows, "batches": math.ceil(num_bands / BAND_BATCH_SIZE)}

    def compute_buckets(row: dict) -> dict:
        return {
            "buckets": _compute_band_buckets(
                np.array(row["remainder"]), row["family"], row["rows"], row["batch"]
            )
        }

    planned = map_rows(
        remainders, plan_bands, f"{remainders.schema.toDDL()}, rows int, batches int"
    )
    batches = with_columns(
        repartition_by_keys(planned, ["node"]),
        batch="explode(sequence(0, batches - 1))",
    )
    banded = stage(
        map_rows(
            batches, compute_buckets, "node bigint, root bigint, buckets array<bigint>"
        )
    )
    banded = banded.selectExpr("node", "root", "explode(buckets) AS bucket")
    mixed_buckets = (
        banded.groupBy("bucket")
        .agg(*to_named_columns(size="count(*)", mixed="min(root) < max(root)"))
        .where("mixed")
    )
    return stage(
        join_with_key_counts(
            banded, stage(mixed_buckets), ["bucket"], ["node"], "size"
        ).select(*banded.columns)
    )


def choose_band_shape(similarity: float, family_size: int) -> tuple[int, int]:
    """Return the most rows per band within the family's budget, and the band count needed to meet `MAX_MISS_RATE`."""
    shapes = (
        (band_rows, math.ceil(-math.log(MAX_MISS_RATE) / similarity**band_rows))
        for band_rows in range(1, 33)
    )
    return max(shape for shape in shapes if shape[1] <= BAND_BUDGET * family_size**0.25)


def _compute_band_buckets(
    remainder: np.ndarray, family: int, band_rows: int, batch: int
) -> np.ndarray:
    """Compute the LSH buckets of a shingle set for one batch of bands."""
    num_samples = band_rows * BAND_BATCH_SIZE
    salts = mix64(
        ~np.arange(batch * num_samples, (batch + 1) * num_samples, dtype=np.uint64)
        * np.uint64(GOLDEN_GAMMA)
    )
    odd_hashes = (remainder >> 32).astype(np.uint32) | 1
    multipliers = salts.astype(np.uint32) | 1
    signature = np.full(num_samples, 2**32 - 1, np.uint32)
    for offset in range(0, len(odd_hashes), SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            (odd_hashes[offset : offset + SHINGLE_BATCH_SIZE, None] * multipliers).min(
                axis=0
            ),
            out=signature,
        )
    return (
        mix64(signature + salts).reshape(-1, band_rows).sum(axis=1).view(np.int64)
        ^ family
    )
