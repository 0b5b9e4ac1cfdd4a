"""Streaming jobs that process the output of a running crawl."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from morada.functions.dates import to_local_date
from morada.functions.sql import to_named_columns
from morada.operators.extraction import (
    LINK_FIELDS,
    extract_cards,
    extract_details,
    split_failures,
)
from morada.session import run_concurrently
from morada.sources.batch_table import BatchTable
from morada.sources.crawl_store import ERRORS_SUFFIX
from morada.streaming.deliveries import (
    deduplicate_stream,
    deduplicate_within_partitions,
)
from morada.streaming.sinks import RunningJob, upsert_stream, write_batches

_DAILY_KEYS = ["transacao", "day"]
_HEALTH_SCHEMA = """transacao string, day date, fetches bigint, failed bigint, empty_pages bigint,
    failure_rate double, last_fetch_at timestamp"""


def ingest_detail_pages(
    pages: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Extract incoming advert pages into the `details` and `details_erros` tables, deduplicated by `fetch_id`.

    Reading the job returns the union of both tables, where each row has either `content` or `erro`.
    """
    fetches = deduplicate_stream(
        extract_details(pages, copy_key="fetch_id"), "fetch_id"
    )
    results_table = BatchTable.like(
        split_failures(fetches).results, f"{folder}/details"
    )
    errors_table = BatchTable.like(
        split_failures(fetches).errors, f"{folder}/details{ERRORS_SUFFIX}"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = zip(
            (results_table, errors_table), split_failures(batch_df), strict=True
        )
        run_concurrently(
            batch_df.sparkSession,
            (partial(table.commit, df, batch_id) for table, df in outputs),
        )

    query = write_batches(fetches, write_batch, folder, interval)
    return RunningJob(
        query,
        lambda: results_table.read().unionByName(
            errors_table.read(), allowMissingColumns=True
        ),
    )


def queue_new_adverts(
    pages: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain the `queue` table: one row per link on incoming result pages, with its earliest occurrence.

    A late-arriving page with an earlier occurrence of a link updates that link's row.
    """
    cards = extract_cards(pages, LINK_FIELDS).where("url_imovel IS NOT NULL")
    first_seen_expr = "min(struct(fetched_at, fetch_id, anuncio_pagina, id_imovel, search_id, pagina))"
    queue = cards.groupBy("url_imovel").agg(*to_named_columns(seen=first_seen_expr))
    queue = queue.selectExpr(
        "url_imovel",
        "seen.id_imovel",
        "seen.fetched_at AS first_seen_at",
        "seen.search_id",
        "seen.pagina",
    )
    return upsert_stream(queue, ["url_imovel"], folder, "queue", interval)


def watch_fetches(
    pages: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain the `health` table: counts of fetched, failed and empty advert pages per market and local day.

    The only state is one bit per fetch. Each batch writes the counts for its new fetches, and the table returned
    by `get_health_table` sums them.
    """
    outcomes = pages.selectExpr(
        "fetch_id",
        "transacao",
        "fetched_at",
        "erro IS NOT NULL AS failed",
        "erro IS NULL AND coalesce(content, '') = '' AS empty",
    )
    fetches = deduplicate_stream(
        deduplicate_within_partitions(outcomes, "fetch_id"), "fetch_id"
    ).selectExpr(
        "transacao",
        f"{to_local_date('fetched_at')} AS day",
        "1L AS fetches",
        "bigint(failed) AS failed",
        "bigint(empty) AS empty_pages",
        "fetched_at AS last_fetch_at",
    )
    health_table = get_health_table(pages.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        health_table.commit(_aggregate_daily_totals(batch_df), batch_id)

    return RunningJob(
        write_batches(fetches, write_batch, folder, interval), health_table.read
    )


def get_health_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table that `watch_fetches` maintains in `folder`. Any session can read it while the job runs."""
    return BatchTable(
        spark,
        f"{folder}/health",
        _HEALTH_SCHEMA,
        _DAILY_KEYS,
        merge=_aggregate_daily_totals,
    )


def _aggregate_daily_totals(counts: DataFrame) -> DataFrame:
    totals = {name: f"sum({name})" for name in ("fetches", "failed", "empty_pages")}
    rate_expr = "sum(failed) / sum(fetches)"
    return counts.groupBy(*_DAILY_KEYS).agg(
        *to_named_columns(
            **totals, failure_rate=rate_expr, last_fetch_at="max(last_fetch_at)"
        )
    )
