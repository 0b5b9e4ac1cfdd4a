"""Pipeline stages that apply the corpus operators' results to the documents.

Every stage takes a Spark session, the previous stage's output and the directory of the input tables.
All but the last return the columns of `documents` and drop any other column, regardless of its name.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import with_columns, comma_separated, to_named_columns
from morada.llm.corpus import (
    KEY_COLUMNS,
    null_safe_key,
    select_with_key,
    read_documents,
    read_labels,
)
from morada.llm.jobs import SOURCE_WEIGHTS
from morada.llm.line_dedup import remove_shared_blocks
from morada.llm.mixing import assign_cyclic_weights, mix_sources
from morada.llm.near_dedup import find_near_duplicates
from morada.llm.pieces import encode_pieces
from morada.llm.quality import evaluate_quality, with_base_quality_flag
from morada.operators.joins import attach
from morada.operators.latest import keep_latest
from morada.sources.tables import stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_poor_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the rows that pass the quality rules, calibrated on the `labels` table in `data_dir`.

    Null and blank texts are dropped. Duplicate rows get the same result, and a null id, language or source has no effect.
    """
    join_keys = [*KEY_COLUMNS, "language"]
    language_key = null_safe_key("stratum")
    evaluated = evaluate_quality(docs, read_labels(spark, data_dir)).documents
    rejected = stage(
        evaluated.where("NOT kept").selectExpr(
            *KEY_COLUMNS, f"{language_key} AS language"
        )
    )
    rows = select_with_key(docs, *COLUMNS, f"{null_safe_key('lang')} AS language")
    return attach(rows, rejected, join_keys, KEY_COLUMNS, "left_anti").select(*COLUMNS)


def drop_shared_blocks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove blocks of lines found in an earlier document, then drop edited rows that fail the base quality rules.

    Unedited rows pass through, including null and blank texts. Duplicate rows are edited identically, and
    rows with a null id rank last.
    """
    edited = remove_shared_blocks(docs, carry=COLUMNS).selectExpr(
        *COLUMNS, "removed_chars > 0 AS was_cut"
    )
    remaining = with_base_quality_flag(edited, "if(was_cut, text, NULL)").where(
        "NOT (was_cut AND base_failed)"
    )
    return with_columns(remaining, n_chars="if(was_cut, length(text), n_chars)").select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: that of its earliest document, even if the row is duplicated.

    A near duplicate no longer resembles its original once their shared lines are removed. A text that differs from
    the one stored for its id in the `documents` table is therefore compared in both variants, and is dropped if
    either is clustered with an earlier id. Null and blank texts never match. Rows with a null id rank last and
    have only one variant.
    """
    rows = select_with_key(docs, *COLUMNS)
    source_docs = select_with_key(read_documents(spark, data_dir), "doc_id", "text")
    key_counts = stage(rows.groupBy(*KEY_COLUMNS, "doc_id").count())
    changed = key_counts.join(
        source_docs.select(*KEY_COLUMNS), list(KEY_COLUMNS), "left_anti"
    ).groupBy("doc_id")
    key_hash = f"xxhash64({comma_separated(KEY_COLUMNS)})"
    unedited = attach(
        source_docs,
        stage(changed.agg(*to_named_columns(identity=f"min({key_hash})"))),
        ["doc_id"],
        KEY_COLUMNS,
    )
    variants = unedited.select("doc_id", "text", "identity").union(
        rows.selectExpr("doc_id", "text", key_hash)
    )
    clusters = stage(find_near_duplicates(variants, form_of="identity"))

    by_id = clusters.groupBy("doc_id").agg(
        *to_named_columns(follows="min(component_id) < doc_id")
    )
    flagged = key_counts.join(
        clusters.select(*KEY_COLUMNS, "keeper").distinct(), list(KEY_COLUMNS)
    ).join(by_id, "doc_id", "left")
    # A cluster's earliest document may be an unedited variant, in which case the edited one is kept instead.
    is_first_variant = (
        "row_number() OVER (PARTITION BY doc_rank, keeper ORDER BY doc_version) = 1"
    )
    flagged = with_columns(
        flagged,
        kept=f"doc_rank = keeper.doc_rank AND {is_first_variant} AND follows IS NOT TRUE",
    )
    duplicate_keys = stage(flagged.where("NOT kept OR count > 1"))
    unique_rows = attach(
        rows, duplicate_keys.select(*KEY_COLUMNS), KEY_COLUMNS, KEY_COLUMNS, "left_anti"
    )
    # Deduplicating rows sorts their texts, so limit it to the keys that occur more than once.
    duplicate_rows = attach(
        rows,
        duplicate_keys.where("kept").select(*KEY_COLUMNS),
        KEY_COLUMNS,
        KEY_COLUMNS,
        "left_semi",
    )
    return unique_rows.unionByName(
        keep_latest(duplicate_rows, KEY_COLUMNS, ["lang", "source", "n_chars"])
    ).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample rows to match the source weights. Texts are never split, so the few fractional repeats are rounded.

    Null and blank texts have no words and are dropped. Null is a valid source, and duplicate rows count separately.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).repeat_whole(
        docs, COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's `doc_id`, its token `ids`, the token count and whether the ids decode back to its text.

    A null text yields null ids and an empty text yields no ids. Rows with the same id and text get the same ids.
    """
    return encode_pieces(docs)
