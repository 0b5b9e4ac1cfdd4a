"""Streaming jobs that update listings and their price predictions as records are scraped."""

from pyspark.sql import DataFrame, SparkSession

from morada.functions.numbers import is_positive
from morada.functions.sql import with_columns
from morada.models.saved_networks import (
    select_first_network_per_market,
    predict_listing_prices,
    filter_valid_networks,
)
from morada.operators.geocoding import geocode, build_address_lookup
from morada.operators.latest import keep_latest_with_aggregates
from morada.operators.normalization import RECORD_URL, normalize_records
from morada.session import materialize, create_small_df
from morada.sources.batch_table import BatchTable
from morada.sources.tables import SCHEMAS
from morada.streaming.deliveries import deduplicate_stream
from morada.streaming.sinks import RunningJob, write_batches


def maintain_latest_listings(
    records: DataFrame, gazetteer: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain the `listings` table: the latest normalized record per URL, with coordinates and a `scrapes` count.

    The only state is one bit per record. Each batch geocodes and writes its latest new record per URL, and the
    table returned by `get_listings_table` selects the latest across batches. Records without a URL belong to no
    listing and are written unchanged to the `unlinked` table. A single query writes both tables from one read of
    the records, so they stay in sync.
    """
    with_raw_record = with_columns(
        records, record=f"if({RECORD_URL} IS NULL, struct(*), NULL)"
    )
    normalized = normalize_records(
        with_raw_record, keep=["record", "record_id", "transacao", "scraped_at"]
    )
    deduplicated = deduplicate_stream(normalized, "record_id", exempt="url IS NULL")
    listings_table = get_listings_table(records.sparkSession, folder)
    unlinked_table = BatchTable.like(records, f"{folder}/unlinked", ["record_id"])
    address_lookup = materialize(build_address_lookup(gazetteer))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scrapes = with_columns(
            batch_df.where("record IS NULL").drop("record"), scrapes="1L"
        )
        listings_table.commit(
            geocode(_get_latest_scrapes(scrapes), address_lookup, sample=scrapes),
            batch_id,
        )
        unlinked_table.commit(
            batch_df.where("record IS NOT NULL").select("record.*"), batch_id
        )

    return RunningJob(
        write_batches(deduplicated, write_batch, folder, interval), listings_table.read
    )


def get_listings_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table that `maintain_latest_listings` writes in `folder`. Any session can read it while the job runs."""
    normalized_ddl = (
        normalize_records(create_small_df(spark, [], SCHEMAS["detail_records"]))
        .schema.toNullable()
        .toDDL()
    )
    schema = f"{normalized_ddl}, longitude double, latitude double, scrapes bigint"
    return BatchTable(
        spark, f"{folder}/listings", schema, ["url"], merge=_get_latest_scrapes
    )


def score_new_listings(
    records: DataFrame, networks: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain the `scores` table: score each incoming record with a positive area using its market's first valid network."""
    market_networks = materialize(
        select_first_network_per_market(filter_valid_networks(networks))
    )
    schema = "record_id bigint, url string, network_id bigint, preco double, prediction double, price_ratio double"
    table = BatchTable(records.sparkSession, f"{folder}/scores", schema, ["record_id"])
    ratio_expr = f"CASE WHEN preco > 0 AND {is_positive('prediction')} THEN preco / prediction END AS price_ratio"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = predict_listing_prices(
            batch_df.where("area > 0"), market_networks
        )
        table.commit(
            predictions.selectExpr(
                "record_id", "url", "network_id", "preco", "prediction", ratio_expr
            ),
            batch_id,
        )

    return RunningJob(
        write_batches(normalize_records(records), write_batch, folder, interval),
        table.read,
    )


def _get_latest_scrapes(listings: DataFrame) -> DataFrame:
    return keep_latest_with_aggregates(
        listings, ["url"], ["scraped_at", "record_id"], scrapes="sum(scrapes)"
    )
