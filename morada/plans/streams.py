"""Streaming jobs that process all available data in the stored tables and then stop.

Rerunning a job with the same `out_dir` resumes from its checkpoint. To monitor a directory continuously, pass
`stream_new_files` or `tail_logs` from `morada.streaming.inputs` and a trigger interval to the jobs in
`morada.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from morada.session import resolve_output_dir
from morada.sources.tables import read_table
from morada.streaming import crawl, freshness, listings
from morada.streaming.inputs import stream_refresh_lines, replay_table


def incremental_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming detail pages, write records and errors per micro-batch, and return each fetch's outcome."""
    output_dir = resolve_output_dir(spark, out_dir)
    ingested_df = crawl.ingest_detail_pages(
        replay_table(spark, data_dir, "detail_pages", output_dir), output_dir
    ).result()
    return ingested_df.selectExpr(
        "fetch_id",
        "url_imovel",
        "if(erro IS NULL, 'result', 'error') AS outcome",
        "bigint(array_size(map_keys(content))) AS fields",
        "content['preco'] AS preco",
        "content['endereco'] AS endereco",
        "erro",
    )


def stream_new_listing_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enqueue each listing URL from incoming result pages exactly once for the detail crawl."""
    output_dir = resolve_output_dir(spark, out_dir)
    return crawl.queue_new_adverts(
        replay_table(spark, data_dir, "result_pages", output_dir), output_dir
    ).result()


def stream_crawl_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of fetched, failed and empty detail pages per market."""
    output_dir = resolve_output_dir(spark, out_dir)
    return crawl.watch_fetches(
        replay_table(spark, data_dir, "detail_pages", output_dir), output_dir
    ).result()


def stream_latest_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest typed, geocoded listings. Records without a URL are quarantined in `unlinked/`."""
    output_dir = resolve_output_dir(spark, out_dir)
    records = replay_table(spark, data_dir, "detail_records", output_dir)
    return listings.maintain_latest_listings(
        records, read_table(spark, data_dir, "gazetteer"), output_dir
    ).result()


def stream_score_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score newly scraped listings with a saved neural network and compare asking prices with the predictions."""
    output_dir = resolve_output_dir(spark, out_dir)
    records = replay_table(spark, data_dir, "detail_records", output_dir)
    return listings.score_new_listings(
        records, read_table(spark, data_dir, "saved_networks"), output_dir
    ).result()


def data_freshness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the refresh log and maintain each source's "last updated" banner.

    The log is either the `refresh_log` table or a directory of that name with one `<fonte>.log` text file per source.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    return freshness.follow_refresh_log(
        stream_refresh_lines(spark, data_dir, output_dir), output_dir
    ).result()


def stream_refresh_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the refresh log and maintain each source's refresh `history`, including the time between refreshes.

    Reads the same log as `data_freshness`. If a file is replaced or truncated, all of its lines are appended to the
    existing history.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    return freshness.maintain_refresh_history(
        stream_refresh_lines(spark, data_dir, output_dir), output_dir
    ).result()
