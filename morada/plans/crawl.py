"""Jobs for planning crawls, storing their results and extracting data from the fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import with_columns
from morada.operators import extraction, frontier, quarantine
from morada.operators.cleaning import get_latest_listings
from morada.operators.joins import salted_join
from morada.operators.latest import keep_latest
from morada.operators.normalization import normalize_records
from morada.session import run_concurrently, materialize, resolve_output_dir
from morada.sources.crawl_store import ERRORS_SUFFIX, read_crawl, write_crawl
from morada.sources.folders import exists
from morada.sources.tables import read_table, table_path, write_table

_FETCH = "fetch_id bigint, url_imovel string, transacao string, fetched_at timestamp"
_LAST_FETCH = ["fetched_at", "fetch_id"]


def search_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's parameters, HTTP status, advert count and result page count."""
    searches = read_table(spark, data_dir, "searches").drop("base_url", "fetched_at")
    return with_columns(
        extraction.count_adverts(searches),
        paginas=frontier.page_count("imoveis"),
        paginas_round_up=frontier.page_count("imoveis", round_up=True),
    )


def crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    round_up: bool = False,
) -> DataFrame:
    """List the result page URLs to fetch, based on the advert count on each search's first page.

    Writes `frontier`, and `unsized_searches` with the status of searches that have no advert count.
    """
    out = resolve_output_dir(spark, out_dir)
    searches = materialize(
        extraction.count_adverts(read_table(spark, data_dir, "searches"))
    )
    write_table(
        searches.where("imoveis IS NULL").drop("imoveis"), out, "unsized_searches"
    )
    return write_table(frontier.plan_pages(searches, round_up), out, "frontier")


def resume_result_crawl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    round_up: bool = False,
) -> DataFrame:
    """Write the planned result pages that are missing from an interrupted crawl to `pending_pages`."""
    planned = frontier.plan_pages(
        extraction.count_adverts(read_table(spark, data_dir, "searches")), round_up
    )
    pending = frontier.pending_pages(
        planned, read_table(spark, data_dir, "result_pages", missing_ok=True)
    )
    return write_table(pending, resolve_output_dir(spark, out_dir), "pending_pages")


def resume_detail_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the adverts that are linked from a card but not yet scraped to `pending_adverts`."""
    pages = read_table(spark, data_dir, "result_pages", missing_ok=True).select(
        "fetched_at", "content", "erro"
    )
    pending = frontier.pending_adverts(
        extraction.add_extraction_date(
            extraction.extract_cards(pages, extraction.LINK_FIELDS)
        ),
        read_table(spark, data_dir, "detail_pages", missing_ok=True),
        read_table(spark, data_dir, "detail_records", missing_ok=True),
    )
    return write_table(pending, resolve_output_dir(spark, out_dir), "pending_adverts")


def write_crawl_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "adverts",
) -> DataFrame:
    """Write the advert crawl to the tables `<name>` and `<name>_erros`, and return a summary of each row.

    Keeps every successful fetch and the latest failure for each URL.
    """
    out = resolve_output_dir(spark, out_dir)
    _save_crawl(spark, data_dir, out, name)
    stored = _load_crawl(spark, out, name)
    results = stored.results.selectExpr(
        "fetch_id",
        "url_imovel",
        "'result' AS outcome",
        "sha2(content, 256) AS content_sha256",
    )
    errors = stored.errors.selectExpr(
        "fetch_id", "url_imovel", "'error' AS outcome", "erro"
    )
    return results.unionByName(errors, allowMissingColumns=True)


def scan_crawl_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "adverts",
) -> DataFrame:
    """Load a stored advert crawl and return the page count and latest error for each URL.

    An existing crawl in `out_dir` is not modified. If none exists, the fetched pages are written there first.
    """
    out = resolve_output_dir(spark, out_dir)
    if not any(
        exists(spark, table_path(out, table)) for table in (name, name + ERRORS_SUFFIX)
    ):
        _save_crawl(spark, data_dir, out, name)
    stored = _load_crawl(spark, out, name)
    page_counts = stored.results.groupBy("url_imovel").count()
    return page_counts.join(stored.errors, "url_imovel", "full").selectExpr(
        "url_imovel", "coalesce(count, 0) AS pages", "erro"
    )


def map_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the advert links on each result page, quarantining pages that raise an error.

    Writes `link_counts` and `link_counts_erros`. The underlying operator accepts any function.
    """
    link_counts = quarantine.map_with_quarantine(
        read_table(spark, data_dir, "result_pages").select(
            "fetch_id", "search_id", "pagina", "content"
        ),
        extraction.count_card_links,
        column="content",
        result_type="bigint",
        keys=["search_id", "pagina"],
        order=["fetch_id"],
        args=[extraction.CARD_LIST.css_class, extraction.CARD_LINK.css_class],
    )
    stored = write_crawl(link_counts, resolve_output_dir(spark, out_dir), "link_counts")
    return stored.results.unionByName(
        stored.errors, allowMissingColumns=True
    ).selectExpr(
        "fetch_id",
        "search_id",
        "pagina",
        "erro IS NOT NULL AS failed",
        "result AS links",
        "erro",
    )


def extract_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse stored result pages into the `cards` table, adding the extraction date."""
    cards = extraction.add_extraction_date(
        extraction.extract_cards(
            read_table(spark, data_dir, "result_pages").drop("search_id")
        )
    )
    return write_table(
        cards.drop("fetched_at", "erro"), resolve_output_dir(spark, out_dir), "cards"
    )


def stamp_extraction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the calendar date in the America/Sao_Paulo time zone to each result page fetch."""
    return extraction.add_extraction_date(
        read_table(spark, data_dir, "result_pages").select("fetch_id", "fetched_at")
    )


def card_extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of failed pages, pages without cards and cards missing each field."""
    return extraction.summarize_card_health(read_table(spark, data_dir, "result_pages"))


def cards_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each advert's latest card with its originating search and its latest normalized details."""
    cards = extraction.extract_cards(read_table(spark, data_dir, "result_pages")).where(
        "url_imovel IS NOT NULL"
    )
    cards = materialize(
        keep_latest(cards, ["url_imovel"], [*_LAST_FETCH, "-anuncio_pagina"])
    )
    searches = read_table(spark, data_dir, "searches").select(
        "search_id", "transacao", "localidade"
    )
    details = get_latest_listings(
        normalize_records(read_table(spark, data_dir, "detail_records")), "record_id"
    )
    details = details.selectExpr(
        "url AS url_imovel", "record_id", "preco", "area", "quartos"
    )
    joined = salted_join(cards, searches, ["search_id"], ["url_imovel"])
    projected = joined.select(
        "url_imovel",
        "id_imovel",
        "destaque",
        "bairro",
        "descricao",
        "transacao",
        "localidade",
    )
    return projected.join(details, "url_imovel", "left")


def extract_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse stored advert pages into detail records and return one row per field.

    Writes the records to `details`, and failed or empty fetches to `details_erros`.
    """
    fetches = extraction.extract_details(
        read_table(spark, data_dir, "detail_pages")
    ).dropDuplicates(["fetch_id"])
    stored = write_crawl(
        extraction.split_failures(materialize(fetches)),
        resolve_output_dir(spark, out_dir),
        "details",
    )
    return stored.results.selectExpr(
        "fetch_id", "url_imovel", "explode(content) AS (field, value)"
    )


def extract_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the amenities and their display text from each stored advert page."""
    pages = read_table(spark, data_dir, "detail_pages").drop("transacao", "fetched_at")
    records = extraction.extract_details(pages.where("erro IS NULL")).dropDuplicates(
        ["fetch_id"]
    )
    fields = records.selectExpr(
        "fetch_id", "url_imovel", "explode(content) AS (amenity, text)"
    )
    return fields.where("amenity NOT IN ('preco', 'condominio', 'iptu', 'endereco')")


def pages_to_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse stored advert pages into the latest normalized listing for each URL.

    Writes `listings` partitioned by market. Failed fetches and pages with no values, such as blocked
    pages, go to `listings_erros` and never supersede an earlier valid page.
    """
    out = resolve_output_dir(spark, out_dir)
    fetches = extraction.extract_details(read_table(spark, data_dir, "detail_pages"))
    empty_error = "CASE WHEN size(array_compact(map_values(content))) = 0 THEN 'no values on the page' END"
    records, errors = extraction.split_failures(
        materialize(with_columns(fetches, erro=f"coalesce(erro, {empty_error})"))
    )
    latest = keep_latest(records, ["url_imovel"], _LAST_FETCH)
    listings = normalize_records(
        latest,
        ["fetch_id", "transacao", "fetched_at"],
        url="url_imovel",
        payload="content",
    )
    stored, _ = run_concurrently(
        spark,
        [
            lambda: write_table(listings, out, "listings", ["transacao"]),
            lambda: write_table(errors.distinct(), out, "listings" + ERRORS_SUFFIX),
        ],
    )
    return stored


def _save_crawl(spark: SparkSession, data_dir: str, out: str, name: str) -> None:
    results, errors = extraction.split_failures(
        read_table(spark, data_dir, "detail_pages")
    )
    deduplicated = keep_latest(results, ["fetch_id"], ["fetched_at"])
    write_crawl(
        quarantine.QuarantineResult(
            deduplicated, keep_latest(errors, ["url_imovel"], _LAST_FETCH)
        ),
        out,
        name,
    )


def _load_crawl(
    spark: SparkSession, out: str, name: str
) -> quarantine.QuarantineResult:
    return read_crawl(
        spark, out, name, f"{_FETCH}, content string", f"{_FETCH}, erro string"
    )
