"""Detect duplicate listings, where the same property is advertised under several URLs."""

from pyspark.sql import DataFrame

from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    to_named_columns,
)
from morada.operators.geocoding import with_address_key
from morada.operators.joins import salted_join
from morada.session import materialize

PROPERTY_MATCH_KEYS = (
    "transacao",
    "address_key",
    "area",
    "tipo",
    "quartos",
    "banheiros",
    "vagas_de_carro",
)


def group_duplicate_listings(
    listings_df: DataFrame, tolerance_divisor: int = 20
) -> DataFrame:
    """Group priced listings of the same property whose consecutive prices are within a relative tolerance.

    The tolerance is `1 / tolerance_divisor` (5% by default). Returns every listing that has a duplicate, with
    its group's lowest id and size, and a `keep` flag marking the group's most recent listing.

    Listings are never compared pairwise. Prices are bucketed into bands narrower than the tolerance, so all
    listings in a band match, and consecutive bands merge when the gap between them is within the tolerance.
    The window therefore processes one row per band, regardless of the number of duplicates.
    """
    keyed_df = with_address_key(listings_df).where("address_key IS NOT NULL")
    banded_df = materialize(
        keyed_df.selectExpr(
            "listing_id",
            "scraped_at",
            "preco",
            f"struct({comma_separated(PROPERTY_MATCH_KEYS)}) AS property",
            f"floor(log({literal(1 + 0.9 / tolerance_divisor)}, preco)) AS band",
        )
    )
    band_stats_df = banded_df.groupBy("property", "band").agg(
        *to_named_columns(
            cheapest="min(preco)",
            dearest="max(preco)",
            members="count(*)",
            lowest_id="min(listing_id)",
            newest="max(struct(scraped_at, listing_id))",
        )
    )
    band_window = "OVER (PARTITION BY property ORDER BY band)"
    band_stats_df = with_columns(
        band_stats_df,
        gap=f"{tolerance_divisor} * cheapest > {tolerance_divisor + 1} * lag(dearest) {band_window}",
    )
    group_window = "OVER (PARTITION BY property, run)"
    groups_df = with_columns(
        band_stats_df, run=f"count_if(gap) {band_window}"
    ).selectExpr(
        "property",
        "band",
        f"min(lowest_id) {group_window} AS group_id",
        f"sum(members) {group_window} AS group_size",
        f"max(newest) {group_window} AS newest",
    )
    duplicates_df = salted_join(
        banded_df,
        groups_df.where("group_size > 1"),
        ["property", "band"],
        ["listing_id"],
        "inner",
    )
    return duplicates_df.selectExpr(
        "listing_id", "group_id", "group_size", "listing_id = newest.listing_id AS keep"
    )
