"""Upstream pipeline stages shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from morada.models.dataset import FOLDS, Dataset, assign_split
from morada.models.features import LOCATION, STRUCTURE, add_log_distances
from morada.operators.cleaning import (
    ScreeningResult,
    get_latest_listings,
    screen_listings,
)
from morada.operators.enrichment import add_location_features
from morada.operators.geocoding import geocode, build_address_lookup
from morada.operators.normalization import LISTING_COLUMNS, normalize_records
from morada.session import materialize
from morada.sources.tables import read_table

_SCREENING_COLUMNS = {
    "listing_id",
    "record_id",
    "transacao",
    "scraped_at",
    "url",
    "preco",
    "area",
    "longitude",
    "latitude",
}


def screen_records(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = LISTING_COLUMNS
) -> ScreeningResult:
    """Normalise the raw records, keep the latest per URL, geocode them and compute outlier bounds."""
    normalized = _prune_columns(
        normalize_records(read_table(spark, data_dir, "detail_records")),
        ["endereco", *extra_columns],
    )
    address_lookup = build_address_lookup(read_table(spark, data_dir, "gazetteer"))
    return screen_listings(
        geocode(
            get_latest_listings(normalized, "record_id"), address_lookup, row_id="url"
        )
    )


def screen_stored_listings(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = LISTING_COLUMNS
) -> ScreeningResult:
    """Keep the latest stored listing per URL and compute outlier bounds."""
    return screen_listings(
        get_latest_listings(
            _prune_columns(
                read_table(spark, data_dir, "located_listings"), extra_columns
            ),
            "listing_id",
        )
    )


def build_modelling_rows(
    spark: SparkSession,
    data_dir: str,
    extra_columns: Sequence[str] = STRUCTURE.columns,
    folds: int = FOLDS,
) -> DataFrame:
    """Clean the stored listings and assign their train/test split and cross-validation fold."""
    return assign_split(
        screen_stored_listings(spark, data_dir, extra_columns).clean(), folds=folds
    )


def build_structure_dataset(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> Dataset:
    """Build a modelling dataset that uses only the property's structural attributes as features."""
    return Dataset.of(build_modelling_rows(spark, data_dir, folds=folds), STRUCTURE)


def build_enriched_dataset(
    spark: SparkSession, data_dir: str, location_features: DataFrame | None = None
) -> Dataset:
    """Build a modelling dataset with structural and location features, reusing `location_features` if provided."""
    geo_features = read_table(spark, data_dir, "geo_features")
    enriched = add_location_features(
        build_modelling_rows(spark, data_dir),
        geo_features,
        surroundings=location_features,
    )
    return Dataset.of(add_log_distances(materialize(enriched)), STRUCTURE + LOCATION)


def _prune_columns(listings: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    """Drop columns that are unused downstream, because screening materialises its rows."""
    return listings.select(
        *(
            name
            for name in listings.columns
            if name in _SCREENING_COLUMNS or name in extra_columns
        )
    )
