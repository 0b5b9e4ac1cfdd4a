"""Batch BM25 search that shares computation between queries with terms in common.

The corpus is scanned once to get each document's length and its frequencies of the query terms. Queries (items)
are then processed in blocks. The shared term sets of a block are mined into a graph (see `shared_sums`), and every
task fills its accumulators for a few documents at a time and combines them into query scores. No posting lists
are built, so a common term does not become a hot key, and only each task's top-k results are shuffled.
"""

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from morada.functions.sql import with_columns, literal, to_named_columns
from morada.llm.batches import map_slices, run_start_mask
from morada.llm.corpus import NULL_ID_RANK
from morada.llm.shared_sums import SharedSumGraph
from morada.operators.joins import attach
from morada.session import split_key_ranges, create_small_df
from morada.sources.tables import materialize_and_union, stage

# A term is a run of ASCII letters, ASCII digits or non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

ITEMS_PER_BLOCK = 1024
TERMS_PER_BLOCK = 65_536
ACCUMULATORS_AT_ONCE = 1 << 20
SIEVE_BITS = 1 << 24

_HITS = "item bigint, document bigint, score bigint"
_FOLDED = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 in fixed-point arithmetic, so that scores do not depend on summation order.

    `k1_tenths` controls term frequency saturation, and `b_percent` controls document length normalisation.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b lies between 0 and 100 percent"
            )

    def weight(self, holders: str, documents: int) -> str:
        """Build SQL for a term's IDF, scaled by 1,000, where `holders` is its document frequency."""
        return f"floor(1000 * ln({literal(2 * documents + 2)} / (2 * {holders} + 1)))"

    def damping(self, doc_lengths: list[int], documents: int, terms: int) -> np.ndarray:
        """Return the length-normalised k1 (the half-saturation term frequency) per document, scaled by 1,000."""
        length_norms = [
            100 - self.b_percent + self.b_percent * length * documents // terms
            for length in doc_lengths
        ]
        return self.k1_tenths * np.array(length_norms, np.int64)

    def saturation(self, counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, tf / (tf + normalised k1), scaled by 1,000,000."""
        return 1_000_000_000 * counts // (1000 * counts + damping)


def search(
    docs: DataFrame, items: DataFrame, top_k: int = 20, scorer: Bm25 | None = None
) -> DataFrame:
    """Return the `top_k` documents for each item's `text`, as `item_id`, `rank` (1-based), `doc_id` and `score`.

    Matching is case-insensitive for ASCII letters, and terms are weighted by their frequency in the query. Only
    positive scores are returned, with ties broken by doc_id, nulls last. Null texts and texts without terms
    match nothing and are excluded from the document count. Rows of `docs` are not deduplicated. Distinct texts
    with the same item_id (including null) are combined into one query. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if top_k < 1:
        raise ValueError("at least one document must be asked for")
    scorer, query_terms_df = scorer or Bm25(), stage(_count_item_terms(items))
    doc_terms_df = stage(
        _count_document_terms(docs, _build_term_filter(query_terms_df))
    )
    num_docs, total_terms = doc_terms_df.selectExpr("count(*)", "sum(length)").first()
    docs_by_term = doc_terms_df.selectExpr("explode(terms) AS term").groupBy("term")
    idf_df = stage(
        docs_by_term.agg(
            *to_named_columns(weight=scorer.weight("count(*)", num_docs))
        ).where("weight > 0")
    )
    weighted_df = stage(attach(query_terms_df, idf_df, ["term"], ["item"]))

    def search_block(first_item: int | None, last_item: int | None) -> DataFrame:
        if first_item is None:
            return create_small_df(docs.sparkSession, [], _HITS)
        block = _QueryBlock.of(
            weighted_df.where(
                weighted_df["item"].between(first_item, last_item)
            ).toArrow()
        )
        return _top_k_per_partition(
            doc_terms_df, block, top_k, scorer, num_docs, total_terms
        )

    item_ranges = split_key_ranges(
        stage(weighted_df.groupBy("item").count()), ITEMS_PER_BLOCK, TERMS_PER_BLOCK
    )
    [hits_df] = materialize_and_union(
        ([search_block(first, last)], is_last) for first, last, is_last in item_ranges
    )
    ranked_df = with_columns(
        hits_df,
        rank="row_number() OVER (PARTITION BY item ORDER BY score DESC, document)",
    )
    return ranked_df.where(f"rank <= {top_k}").selectExpr(
        f"nullif(item, {literal(NULL_ID_RANK)}) AS item_id",
        "rank",
        f"nullif(document, {literal(NULL_ID_RANK)}) AS doc_id",
        "score",
    )


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries, each represented as a sum of addends.

    An addend is a term times a power of two, so queries with different frequencies of a term can still share work.
    The addends of `terms[t]` run from `firsts[t]` to `firsts[t + 1]`, and `weights` holds the weight of each.
    """

    items: np.ndarray
    terms: pa.Array
    firsts: np.ndarray
    weights: np.ndarray
    graph: SharedSumGraph

    @classmethod
    def of(cls, query_terms: pa.Table) -> Self:
        """Build a block and its shared-sum graph from a table of `item`, `term`, `repeats` and `weight`."""
        items, item_indices = np.unique(
            query_terms["item"].to_numpy(), return_inverse=True
        )
        terms = query_terms["term"].combine_chunks().dictionary_encode()
        term_freqs = query_terms["repeats"].to_numpy()
        rows, bits = np.nonzero(
            term_freqs[:, None] >> np.arange(int(term_freqs.max()).bit_length()) & 1
        )
        pairs = np.column_stack([terms.indices.to_numpy()[rows], bits])
        unique_pairs, first_indices, addends = np.unique(
            pairs, axis=0, return_index=True, return_inverse=True
        )
        term_offsets = unique_pairs[:, 0].searchsorted(
            np.arange(len(terms.dictionary) + 1)
        )
        weights = (
            query_terms["weight"].to_numpy()[rows[first_indices]] << unique_pairs[:, 1]
        )
        return cls(
            items,
            terms.dictionary,
            term_offsets,
            weights,
            SharedSumGraph.mine(item_indices[rows], addends.ravel()),
        )

    def scores(
        self, terms: np.ndarray, documents: np.ndarray, shares: np.ndarray, width: int
    ) -> np.ndarray:
        """Score `width` documents against every query, given their saturated term frequencies in `shares`."""
        sizes = np.diff(self.firsts)[terms]
        addends = np.repeat(
            self.firsts[terms] - (np.cumsum(sizes) - sizes), sizes
        ) + np.arange(sizes.sum())
        contributions = self.weights[addends] * np.repeat(shares, sizes)
        return self.graph.evaluate(
            addends, np.repeat(documents, sizes), contributions, width
        )


class _TopKCollector:
    """Tracks the running top-k documents for each query in a block.

    A document must beat the query's current k-th hit, with ties broken by id, so large groups of duplicates are
    pruned early. Accepted hits are buffered until there are as many as top-k slots, then merged in a single sort.
    """

    def __init__(self, items: int, top_k: int) -> None:
        self.top = top_k
        self.hits = [np.empty((3, 0), np.int64)]
        self.waiting = 0
        self.last_score = np.ones(items, np.int64)
        self.last_document = np.full(items, NULL_ID_RANK)

    def offer(self, scores: np.ndarray, documents: np.ndarray) -> None:
        """Buffer the qualifying hits from a query-by-document score matrix."""
        items, columns = np.nonzero(
            scores
            >= self.last_score[:, None] + (documents > self.last_document[:, None])
        )
        if len(items):
            self.hits.append(
                np.array([items, documents[columns], scores[items, columns]])
            )
            self.waiting += len(items)
        if self.waiting >= self.top * len(scores):
            self.settle()

    def settle(self) -> np.ndarray:
        """Prune the hits to the top k per query and return their query indices, document ids and scores."""
        hits = np.hstack(self.hits)
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        positions = np.arange(hits.shape[1])
        ranks = positions - np.maximum.accumulate(positions * run_start_mask(hits[0]))
        full_items, kth_documents, kth_scores = hits[:, ranks == self.top - 1]
        self.last_score[full_items], self.last_document[full_items] = (
            kth_scores,
            kth_documents,
        )
        self.hits, self.waiting = [hits[:, ranks < self.top]], 0
        return self.hits[0]


def _count_item_terms(items: DataFrame) -> DataFrame:
    texts_df = items.selectExpr(
        f"coalesce(item_id, {literal(NULL_ID_RANK)}) AS item", "text"
    ).distinct()
    lowercase_expr = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    terms_df = texts_df.selectExpr(
        "item",
        f"explode(regexp_extract_all({lowercase_expr}, {literal(TERM)}, 0)) AS term",
    )
    return terms_df.groupBy("item", "term").agg(*to_named_columns(repeats="count(*)"))


def _build_term_filter(query_terms_df: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash (CRC32) Bloom filter of the query terms. False positives are harmless."""
    bits_by_word = query_terms_df.selectExpr(
        f"crc32(term) % {SIEVE_BITS} AS bit"
    ).groupBy(*to_named_columns(word="bit div 64"))
    bitmap_words = bits_by_word.agg(
        *to_named_columns(bits="bit_or(shiftleft(1L, int(bit % 64)))")
    ).toArrow()
    term_filter = np.zeros(math.ceil(SIEVE_BITS / 64), np.int64)
    term_filter[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return term_filter


def _count_document_terms(docs: DataFrame, term_filter: np.ndarray) -> DataFrame:
    """For each `document` with any terms, return its `length`, the `terms` that pass the filter, and their `counts`."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(term_filter)
    num_bits = SIEVE_BITS

    def count_terms(batch: pa.RecordBatch) -> dict:
        encoded = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        normalised = [text.translate(_FOLDED).strip() for text in encoded]
        tokens = pc.ascii_split_whitespace(
            pa.array(filter(None, normalised), pa.binary()).view(pa.string())
        )
        terms = tokens.flatten().dictionary_encode()
        doc_indices = tokens.value_parent_indices().to_numpy()
        bits = (
            np.fromiter(
                map(zlib.crc32, terms.dictionary.view(pa.binary()).to_numpy(False)),
                np.int64,
            )
            % num_bits
        )
        term_ids = terms.indices.to_numpy()
        vocab_size = max(len(bits), 1)
        in_filter = (broadcast_filter.value[bits // 64] >> bits % 64 & 1).astype(bool)[
            term_ids
        ]
        doc_term_keys, counts = np.unique(
            doc_indices[in_filter] * vocab_size + term_ids[in_filter],
            return_counts=True,
        )
        offsets = doc_term_keys.searchsorted(
            np.arange(len(tokens) + 1) * vocab_size
        ).astype(np.int32)
        return {
            "document": batch["document"].filter(pa.array(map(bool, normalised))),
            "length": tokens.value_lengths().cast(pa.int64()),
            "terms": pa.ListArray.from_arrays(
                offsets, terms.dictionary.take(doc_term_keys % vocab_size)
            ),
            "counts": pa.ListArray.from_arrays(offsets, counts),
        }

    texts_df = docs.selectExpr(
        f"coalesce(doc_id, {literal(NULL_ID_RANK)}) AS document", "text"
    )
    return map_slices(
        texts_df,
        count_terms,
        "document bigint, length bigint, terms array<string>, counts array<bigint>",
    )


def _top_k_per_partition(
    doc_terms_df: DataFrame,
    block: _QueryBlock,
    top_k: int,
    scorer: Bm25,
    *corpus_stats: int,
) -> DataFrame:
    """Score every document against every query in a block, keeping the `top_k` per query within each partition."""
    broadcast_block = doc_terms_df.sparkSession.sparkContext.broadcast(block)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast_block.value
        collector = _TopKCollector(len(queries.items), top_k)
        chunk_size = max(
            ACCUMULATORS_AT_ONCE // (queries.graph.nodes + len(queries.items)), 1
        )
        for chunk in (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        ):
            term_ids = (
                pc.index_in(chunk["terms"].flatten(), queries.terms)
                .fill_null(-1)
                .to_numpy()
            )
            in_block = term_ids >= 0
            doc_indices = np.repeat(
                np.arange(len(chunk)), chunk["terms"].value_lengths()
            )[in_block]
            damping = scorer.damping(chunk["length"].to_pylist(), *corpus_stats)
            saturated_tf = scorer.saturation(
                chunk["counts"].flatten().to_numpy()[in_block], damping[doc_indices]
            )
            collector.offer(
                queries.scores(
                    term_ids[in_block], doc_indices, saturated_tf, len(chunk)
                ),
                chunk["document"].to_numpy(),
            )
        item_indices, doc_ids, scores = collector.settle()
        yield pa.record_batch(
            {"item": queries.items[item_indices], "document": doc_ids, "score": scores}
        )

    return doc_terms_df.mapInArrow(score_partition, _HITS)
