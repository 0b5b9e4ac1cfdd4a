"""Job entry points that run each corpus operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession

from morada.llm import mixing
from morada.llm.conversations import (
    repair_conversations,
    build_repair_report,
    repaired_turns,
)
from morada.llm.corpus import (
    read_benchmark,
    read_conversations,
    read_documents,
    read_labels,
    read_reviewed_findings,
)
from morada.llm.exact_dedup import find_exact_duplicates
from morada.llm.line_dedup import remove_shared_blocks
from morada.llm.near_dedup import find_near_duplicates
from morada.llm.pieces import encode_pieces
from morada.llm.quality import evaluate_quality
from morada.llm.search import search
from morada.llm.secret_scan import fit_secret_model, scan_secrets
from morada.llm.shard_files import write_shards
from morada.llm.sharding import assign_shards
from morada.llm.substring_dedup import WINDOW_WORDS, remove_repeated_units
from morada.llm.token_counts import count_tokens, list_token_files
from morada.llm.toxicity import fit_toxicity, score_toxicity
from morada.llm.turn_order import EditCosts
from morada.operators.partitioning import ensure_min_partitions
from morada.session import resolve_output_dir
from morada.sources.tables import stage, write_table

SOURCE_WEIGHTS = (1, 2, 3)
# The end-of-text token id in the common 50,257-token byte-level vocabulary.
END_OF_TEXT = 50256
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3 and return the number of words sampled from each document."""
    docs = read_documents(spark, data_dir)
    mix = mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), seed=seed
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None, seed: int = 0
) -> DataFrame:
    """Tokenize every text with 10% BPE dropout and check that the ids decode back to the original text."""
    return encode_pieces(
        ensure_min_partitions(read_documents(spark, data_dir)), model_file, seed=seed
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every text against quality rules whose thresholds provably reject few good documents per language."""
    evaluated = evaluate_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    ).documents
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.selectExpr(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, min_recall: float = 0.98
) -> DataFrame:
    """Detect credentials in all texts using fixed patterns and a neural network trained on `reviewed_findings`."""
    model = fit_secret_model(read_reviewed_findings(spark, data_dir), min_recall)
    if model is None:
        raise ValueError(
            "reviewed_findings has too few secrets or too few harmless strings to learn from"
        )
    scanned = scan_secrets(
        ensure_min_partitions(read_documents(spark, data_dir)), model
    )
    return scanned.selectExpr("doc_id", "inline(findings)").drop("lead")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for toxicity. Labels for 20% of the ids are held out for evaluation."""
    docs = ensure_min_partitions(read_documents(spark, data_dir))
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_labels(spark, data_dir).where(f"NOT {HELD_OUT}"))
    )
    return scored.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def without_repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove passages and whole texts that occur earlier in the corpus. Short repeats, such as headings, are kept."""
    return remove_repeated_units(
        ensure_min_partitions(read_documents(spark, data_dir)), min_words=min_words
    )


def without_shared_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the blocks of lines that align with an earlier document."""
    return remove_shared_blocks(ensure_min_partitions(read_documents(spark, data_dir)))


def exact_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index all texts, ignoring whitespace, and identify the document to keep in each group of exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir), out_dir)


def token_counts(
    spark: SparkSession, data_dir: str, separator: int = END_OF_TEXT, dtype: str = "<u2"
) -> DataFrame:
    """Locate documents and count their tokens in the flat `*.bin` files under `tokens`, including subdirectories."""
    return count_tokens(list_token_files(spark, f"{data_dir}/tokens"), separator, dtype)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 75% similarity on five-word shingles, and keep the first of each cluster."""
    clustered = find_near_duplicates(
        ensure_min_partitions(read_documents(spark, data_dir))
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_matches(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Rank documents by BM25 for each benchmark item, to surface possible benchmark contamination."""
    return search(
        ensure_min_partitions(read_documents(spark, data_dir)),
        read_benchmark(spark, data_dir),
        top,
    )


def repaired_conversations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **costs: int
) -> DataFrame:
    """Repair `conversations` so that roles alternate, write `repaired_turns`, and report the edits per conversation.

    Keyword arguments override the `EditCosts` fields: `rerole`, `delete`, `insert` and `truncated`.
    """
    repaired = stage(
        repair_conversations(read_conversations(spark, data_dir), EditCosts(**costs))
    )
    write_table(
        repaired_turns(repaired), resolve_output_dir(spark, out_dir), "repaired_turns"
    )
    return build_repair_report(repaired)


def balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 8
) -> DataFrame:
    """Assign documents to size-balanced shards, co-locating identical texts. Write to `shards/` in `out_dir`, if set.

    The balancing metric `law` is always bytes. A new shard count reassigns all documents, so `grown_shard` is null.
    """
    docs = read_documents(spark, data_dir)
    assigned = assign_shards(docs, shards)
    if out_dir:
        assigned = stage(assigned)
        write_shards(docs, assigned, f"{resolve_output_dir(spark, out_dir)}/shards")
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
