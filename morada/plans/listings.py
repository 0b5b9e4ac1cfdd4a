"""Jobs for building and maintaining the cleaned, geocoded listings table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import with_columns, to_named_columns
from morada.models.dataset import FOLDS, deterministic_hash
from morada.operators import cleaning, outliers
from morada.operators.address_matching import fuzzy_geocode
from morada.operators.cleaning import IS_PRICED, get_latest_listings
from morada.operators.duplicates import group_duplicate_listings
from morada.operators.geocoding import (
    geocode,
    geocode_with_fallback,
    build_address_lookup,
    geocode_held_out,
    find_unmatched_addresses,
)
from morada.operators.joins import join_summary
from morada.operators.latest import keep_latest, keep_latest_with_aggregates
from morada.operators.merging import detect_listing_changes
from morada.operators.normalization import conform_records, normalize_records
from morada.plans.stages import screen_records
from morada.session import run_concurrently, resolve_output_dir
from morada.sources.batch_table import BatchTable
from morada.sources.tables import read_table, stage, write_table


def build_located_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the listings table used by maps and models.

    Geocodes the latest record for each URL and drops incomplete rows and outliers. Writes `listings`
    partitioned by market, and `funnel` with each market's row counts before and after cleaning.
    """
    out = resolve_output_dir(spark, out_dir)
    screening = screen_records(spark, data_dir)
    stored, _ = run_concurrently(
        spark,
        [
            lambda: write_table(screening.clean(), out, "listings", ["transacao"]),
            lambda: write_table(
                screening.funnel(read_table(spark, data_dir, "detail_records")),
                out,
                "funnel",
            ),
        ],
    )
    return stored


def build_listings_with_fallback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the cleaned listings table from agent and owner adverts, approximately geocoding unmatched addresses.

    Outlier fences are computed from exact matches only, so the fallback never affects which of those are kept.
    Writes geocoded `listings` partitioned by market, `unplaced_listings`, and `funnel` with each market's counts.
    """
    out = resolve_output_dir(spark, out_dir)
    agent_records, owner_records = (
        normalize_records(read_table(spark, data_dir, name))
        for name in ("detail_records", "owner_records")
    )
    records = with_columns(agent_records, by_owner="false").unionByName(
        with_columns(owner_records, by_owner="true")
    )
    latest = keep_latest(
        records.where("url IS NOT NULL"),
        ["url"],
        ["scraped_at", "record_id", "by_owner"],
    ).drop("by_owner")
    gazetteers = read_table(spark, data_dir, "gazetteer").unionByName(
        read_table(spark, data_dir, "street_gazetteer")
    )
    geocoded = stage(
        geocode_with_fallback(latest.where(IS_PRICED), build_address_lookup(gazetteers))
    )

    fences = outliers.compute_iqr_fences(geocoded.where("match_level = 'exact'"))
    with_fences = join_summary(geocoded, fences, outliers.MARKET_KEYS, ["url"])
    cleaned = with_fences.where(f"{outliers.within_fences()} IS NOT FALSE").select(
        *geocoded.columns
    )
    matched = cleaned.where("match_level != 'none'")
    unmatched = cleaned.where("match_level = 'none'")
    count_columns = to_named_columns(
        clean_rows="count(*)",
        fallback_rows="count_if(match_level NOT IN ('exact', 'none'))",
        unplaced_rows="count_if(match_level = 'none')",
    )
    raw_counts = records.groupBy("transacao").agg(
        *to_named_columns(raw_rows="count(*)")
    )
    funnel = raw_counts.join(
        cleaned.groupBy("transacao").agg(*count_columns), "transacao", "left"
    ).fillna(0)
    write_args = [
        (matched, out, "listings", ["transacao"]),
        (unmatched, out, "unplaced_listings"),
        (funnel, out, "funnel"),
    ]
    matched, unmatched, _ = run_concurrently(
        spark, (partial(write_table, *args) for args in write_args)
    )
    return matched.unionByName(unmatched)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each cleaning stage, per market."""
    return screen_records(spark, data_dir, extra_columns=()).funnel(
        read_table(spark, data_dir, "detail_records")
    )


def upsert_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly scraped records into the `listings` table, keeping the latest values for each URL.

    The table is initialized from the latest rows of `located_listings`. Only changed rows are written,
    and they are committed atomically, so both interrupted and completed merges are safe to rerun.
    """
    initial = get_latest_listings(
        read_table(spark, data_dir, "located_listings"), "listing_id"
    )
    initial = initial.selectExpr("'kept' AS action", "* EXCEPT (listing_id)")
    table = BatchTable.like(
        initial, f"{resolve_output_dir(spark, out_dir)}/listings", ["url"]
    )
    if table.next_batch() == 0:
        table.commit(initial, 0)
    scraped = get_latest_listings(
        normalize_records(read_table(spark, data_dir, "detail_records")), "record_id"
    ).drop("record_id")
    table.commit(detect_listing_changes(table.read(), scraped), table.next_batch())
    return table.read()


def deduplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored row for each URL, with its version count and first scrape time."""
    listings = read_table(spark, data_dir, "located_listings").where("url IS NOT NULL")
    return keep_latest_with_aggregates(
        listings,
        ["url"],
        ["scraped_at", "listing_id"],
        versions="count(*)",
        first_scraped_at="min(scraped_at)",
    )


def repeated_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate adverts for a property across URLs, with a 5% price tolerance, and flag one to keep."""
    latest = get_latest_listings(
        read_table(spark, data_dir, "located_listings"), "listing_id"
    )
    return group_duplicate_listings(latest.where(IS_PRICED))


def drop_incomplete(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = ("url", "endereco", "preco", "area"),
) -> DataFrame:
    """Return the stored listings that have a value in every required column."""
    return cleaning.drop_incomplete(
        read_table(spark, data_dir, "located_listings"), required
    )


def remove_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: float = outliers.IQR_MULTIPLIER,
) -> DataFrame:
    """Flag listings whose price or area is outside their market's IQR fences.

    Writes `listings` partitioned by `verdict`, which is `kept` or `removed`.
    """
    flagged = outliers.flag_outliers(
        read_table(spark, data_dir, "located_listings").where(IS_PRICED), k=k
    )
    labeled = flagged.selectExpr("*", "if(kept, 'kept', 'removed') AS verdict")
    stored = write_table(
        labeled, resolve_output_dir(spark, out_dir), "listings", ["verdict"]
    )
    return stored.select(
        "listing_id",
        "transacao",
        *outliers.fence_column_names(),
        "preco_outlier",
        "area_outlier",
        "kept",
    )


def trim_outliers_until_stable(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: float = outliers.IQR_MULTIPLIER,
) -> DataFrame:
    """Iteratively remove outliers until none remain, since extreme values mask milder ones.

    Writes the remaining rows to `listings` and returns the iteration history.
    """
    trimmed = outliers.trim_until_stable(
        read_table(spark, data_dir, "located_listings").where(IS_PRICED), k=k
    )
    write_table(
        trimmed.survivors, resolve_output_dir(spark, out_dir), "listings", ["transacao"]
    )
    return trimmed.history


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's quartiles and IQR fences for price, area, fee and tax using quantile sketches."""
    listings = read_table(spark, data_dir, "located_listings")
    return outliers.approximate_fences(
        listings, ["preco", "area", "valor_condominio", "iptu"]
    )


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each record by its address, ignoring case, accents and whitespace differences."""
    addresses = conform_records(read_table(spark, data_dir, "detail_records")).select(
        "record_id", "endereco"
    )
    geocoded = geocode(
        addresses, build_address_lookup(read_table(spark, data_dir, "gazetteer"))
    )
    return geocoded.selectExpr(
        "record_id",
        "endereco",
        "longitude IS NOT NULL AS matched",
        "longitude",
        "latitude",
    )


def geocode_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the distinct addresses that still need geocoding to `backlog`."""
    return write_table(
        _build_geocode_backlog(spark, data_dir),
        resolve_output_dir(spark, out_dir),
        "backlog",
    )


def geocode_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode addresses missing from the gazetteer by their best fuzzy match, with a confidence score."""
    geocoded = fuzzy_geocode(
        _build_geocode_backlog(spark, data_dir),
        build_address_lookup(read_table(spark, data_dir, "gazetteer")),
    )
    return geocoded.drop("last_seen", "asked_before")


def cross_validate_geocoder(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Measure approximate geocoding error by k-fold cross-validation on the street gazetteer's addresses.

    Addresses are hashed into folds, and each held-out fold is geocoded using the other folds of both gazetteers.
    """
    street_gazetteer = read_table(spark, data_dir, "street_gazetteer")
    addresses = build_address_lookup(
        read_table(spark, data_dir, "gazetteer").unionByName(street_gazetteer)
    )
    test_addresses = build_address_lookup(street_gazetteer).selectExpr(
        "address_key", "true AS is_tested"
    )
    fold_expr = f"{deterministic_hash('address_key')} % {folds}"
    geocoded = geocode_held_out(
        addresses.join(test_addresses, "address_key", "left"), fold_expr, folds
    )
    return geocoded.drop("matched_place")


def _build_geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    records = conform_records(read_table(spark, data_dir, "detail_records"))
    return find_unmatched_addresses(records, read_table(spark, data_dir, "gazetteer"))
