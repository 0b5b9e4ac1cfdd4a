"""Geocode addresses using a gazetteer of cached geocoder results."""

from pyspark.sql import DataFrame

from morada.functions.addresses import (
    address_key,
    parse_address_parts,
    tokenize_address,
)
from morada.functions.geometry import haversine_distance_m, is_valid_coordinate
from morada.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    to_named_columns,
)
from morada.operators.address_matching import fuzzy_geocode
from morada.operators.joins import salted_join
from morada.operators.latest import keep_latest
from morada.sources.tables import stage

ADDRESS_PARTS = ("town", "neighbourhood", "street")


def with_address_key(df: DataFrame) -> DataFrame:
    """Add `address_key`, the normalized form of `endereco` used as a join key."""
    return with_columns_no_pushdown(df, address_key=address_key("endereco"))


def with_address_parts(df: DataFrame) -> DataFrame:
    """Add the normalized `ADDRESS_PARTS` of `endereco`. If it has no street, its first token is used instead."""
    tokenized = with_columns_no_pushdown(
        with_columns_no_pushdown(df, _key=address_key("endereco")),
        _pieces=tokenize_address("_key"),
    )
    parts = parse_address_parts("_pieces") | {"street": "get(_pieces, 0)"}
    return with_columns_no_pushdown(
        tokenized, **{name: parts[name] for name in ADDRESS_PARTS}
    ).drop("_key", "_pieces")


def build_address_lookup(gazetteer: DataFrame) -> DataFrame:
    """Return the latest valid coordinates per `address_key`, breaking ties by lowest longitude, then lowest latitude."""
    valid = with_address_key(gazetteer.where(is_valid_coordinate())).where(
        "address_key IS NOT NULL"
    )
    latest = keep_latest(
        valid, ["address_key"], ["updated_at", "-longitude", "-latitude"]
    )
    return latest.select("address_key", "longitude", "latitude")


def geocode(
    listings: DataFrame,
    addresses: DataFrame,
    row_id: str = "record_id",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add `longitude` and `latitude` from the output of `build_address_lookup`; both are null if `endereco` has no match.

    The join is salted because adverts without a street share their neighbourhood's address, which skews the key.
    Hot keys are detected in `sample` if given: a DataFrame with the same addresses that is cheaper to scan.
    """
    sample = None if sample is None else with_address_key(sample)
    geocoded = salted_join(
        with_address_key(listings), addresses, ["address_key"], [row_id], sample=sample
    )
    return geocoded.select(*listings.columns, "longitude", "latitude")


def geocode_with_fallback(
    listings: DataFrame, addresses: DataFrame, row_id: str = "url"
) -> DataFrame:
    """Like `geocode`, but fall back to the best fuzzy match for unknown addresses. Add `match_level` and `confidence`.

    Known addresses get `exact` with confidence 1. Unmatched or blank addresses get `none` with confidence 0.
    """
    keyed_listings = stage(with_address_key(listings))
    addresses = stage(addresses)
    unmatched_keys = (
        keyed_listings.select("address_key")
        .dropna()
        .distinct()
        .join(addresses, "address_key", "left_anti")
    )
    exact_matches = with_columns(addresses, match_level="'exact'", confidence="1D")
    matches = exact_matches.unionByName(
        fuzzy_geocode(unmatched_keys, addresses).drop("matched_place")
    )
    geocoded = salted_join(keyed_listings, matches, ["address_key"], [row_id]).fillna(
        {"match_level": "none", "confidence": 0.0}
    )
    return geocoded.select(
        *listings.columns, "longitude", "latitude", "match_level", "confidence"
    )


def geocode_held_out(addresses: DataFrame, fold_expr: str, num_folds: int) -> DataFrame:
    """Cross-validate fuzzy geocoding: geocode each `is_tested` address from the other folds only and add `error_m`.

    `fold_expr` is a SQL expression over `address_key` with values in [0, `num_folds`). Unmatched addresses have a null error.
    Each fold matches against its own version of the gazetteer, so addresses are parsed once and all folds share one query plan.
    """
    addresses = stage(with_columns(addresses, fold=fold_expr))
    held_out = addresses.where("is_tested").selectExpr(
        "address_key", "fold", "struct(longitude, latitude) AS own"
    )
    other_folds = f"array_remove(sequence(0L, {num_folds - 1}L), bigint(fold))"
    geocoded = fuzzy_geocode(held_out, addresses, "bigint(fold)", other_folds)
    return with_columns(
        geocoded,
        error_m=haversine_distance_m(
            "longitude", "latitude", "own.longitude", "own.latitude"
        ),
    ).drop("own")


def find_unmatched_addresses(listings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each address with no valid gazetteer match, with its record count and whether it was looked up before."""
    by_address = (
        with_address_key(listings)
        .where("address_key IS NOT NULL")
        .groupBy("address_key")
    )
    address_stats = by_address.agg(
        *to_named_columns(
            records="count(*)", example="min(endereco)", last_seen="max(scraped_at)"
        )
    )
    lookup_status = (
        with_address_key(gazetteer)
        .groupBy("address_key")
        .agg(*to_named_columns(placed=f"bool_or({is_valid_coordinate()} IS TRUE)"))
    )
    unmatched = address_stats.join(lookup_status, "address_key", "left").where(
        "placed IS NOT TRUE"
    )
    return with_columns(unmatched, asked_before="placed IS NOT NULL").drop("placed")
