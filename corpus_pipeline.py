"""Corpus pipeline from raw documents to token IDs: quality filters, line and near dedup, source mixing, tokenisation."""

from pyspark.sql import DataFrame, SparkSession

from morada.llm import stages
from morada.llm.corpus import read_documents
from morada.session import resolve_output_dir
from morada.sources.tables import write_table

STAGES = [
    ("quality_rules", stages.drop_poor_documents),
    ("line_dedup", stages.drop_shared_blocks),
    ("near_dedup", stages.drop_near_duplicates),
    ("source_mix", stages.mix_to_weights),
    ("tokenize", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`. Each stage writes a table named after it, which the next stage reads."""
    docs_df = read_documents(spark, sf_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    for stage_name, stage_fn in STAGES:
        docs_df = write_table(stage_fn(spark, docs_df, sf_dir), output_dir, stage_name)
    return docs_df
