"""Detect which scraped listings need to be upserted into the listing table."""

from pyspark.sql import DataFrame


def detect_listing_changes(existing: DataFrame, scraped: DataFrame) -> DataFrame:
    """Return the scraped rows that are new or strictly newer than the existing ones, with their upsert `action`.

    Both inputs must have one row per URL. An update keeps the existing coordinates only if the address
    is unchanged, so that an advert with a new address is geocoded again.
    """
    existing_by_url = existing.selectExpr(
        "url", "struct(scraped_at, endereco, longitude, latitude) AS stored"
    )
    changes = scraped.join(existing_by_url, "url", "left").where(
        "stored IS NULL OR scraped_at > stored.scraped_at"
    )
    return changes.selectExpr(
        "if(stored IS NULL, 'inserted', 'updated') AS action",
        *scraped.columns,
        "if(endereco = stored.endereco, stored.longitude, NULL) AS longitude",
        "if(endereco = stored.endereco, stored.latitude, NULL) AS latitude",
    )
