"""Clean stored or scraped listings: deduplicate by URL and drop ungeocoded, incomplete and outlier rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from morada.functions.geometry import is_valid_coordinate
from morada.functions.numbers import is_positive
from morada.functions.sql import with_columns, to_named_columns
from morada.operators.joins import join_summary
from morada.operators.latest import keep_latest
from morada.operators.outliers import (
    MARKET_KEYS,
    fence_column_names,
    compute_iqr_fences,
    within_fences,
)
from morada.sources.tables import stage

IS_LOCATED = is_valid_coordinate()
IS_PRICED = f"({is_positive('preco')} AND {is_positive('area')})"
IS_COMPLETE = f"({IS_LOCATED} AND {IS_PRICED})"


def get_latest_listings(listings_df: DataFrame, id_col: str) -> DataFrame:
    """Return the latest scraped row per URL, breaking ties by highest id. Rows without a URL are dropped."""
    return keep_latest(
        listings_df.where("url IS NOT NULL"), ["url"], ["scraped_at", id_col]
    )


def drop_incomplete(
    listings_df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Drop the rows in which a required column is null or NaN."""
    return listings_df.dropna(subset=list(required_columns))


@dataclass(frozen=True)
class ScreeningResult:
    """Deduplicated listings joined with their market's IQR fences, used to derive clean rows and funnel counts."""

    fenced: DataFrame

    def clean(self) -> DataFrame:
        """Return the complete listings whose price and area are within the IQR fences."""
        return self.fenced.where(f"{IS_COMPLETE} AND {within_fences()}").drop(
            *fence_column_names()
        )

    def funnel(self, raw_df: DataFrame) -> DataFrame:
        """Count the rows remaining in each market after each cleaning stage."""
        stage_count_exprs = {
            "unique_rows": "count(*)",
            "geocoded_rows": f"count_if({IS_LOCATED})",
            "complete_rows": f"count_if({IS_COMPLETE})",
            "clean_rows": f"count_if({IS_COMPLETE} AND {within_fences()})",
        }
        raw_counts_df = raw_df.groupBy(*MARKET_KEYS).agg(
            *to_named_columns(raw_rows="count(*)")
        )
        stage_counts_df = self.fenced.groupBy(*MARKET_KEYS).agg(
            *to_named_columns(**stage_count_exprs)
        )
        return with_columns(
            raw_counts_df.join(stage_counts_df, list(MARKET_KEYS), "left").fillna(0),
            kept_share="clean_rows / raw_rows",
        )


def screen_listings(deduplicated_df: DataFrame) -> ScreeningResult:
    """Stage listings already deduplicated by URL and join the IQR fences computed from the complete rows."""
    staged_df = stage(deduplicated_df)
    fences_df = compute_iqr_fences(staged_df.where(IS_COMPLETE))
    return ScreeningResult(
        join_summary(staged_df, fences_df, MARKET_KEYS, ["url"]).select(
            *deduplicated_df.columns, *fence_column_names()
        )
    )
