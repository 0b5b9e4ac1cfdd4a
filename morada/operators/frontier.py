"""Build the crawl frontier: the search result pages and linked advert pages that still need to be fetched."""

from pyspark.sql import DataFrame

from morada.functions.sql import with_columns, to_named_columns
from morada.operators.partitioning import repartition_by_keys

ADVERTS_PER_PAGE = 100

_PAGES_PER_CHUNK = 10_000
_IS_SUCCESS = "coalesce(erro IS NULL AND content != '', false)"
_LAST_ERROR = "max_by(erro, if(erro IS NULL, NULL, struct(fetched_at, fetch_id)))"


def page_count(advert_count: str, round_up: bool = False) -> str:
    """Build a SQL expression for a search's page count (at least 1). A partial last page only counts with `round_up`."""
    count_expr = (
        f"({advert_count} - 1) DIV {ADVERTS_PER_PAGE} + 1"
        if round_up
        else f"{advert_count} DIV {ADVERTS_PER_PAGE}"
    )
    return f"CASE WHEN {advert_count} IS NOT NULL THEN greatest({count_expr}, 1) END"


def plan_pages(searches: DataFrame, round_up: bool = False) -> DataFrame:
    """Generate one row with a `page_url` per result page of each search with a non-null advert count (`imoveis`).

    Page ranges are chunked and repartitioned so that a very large search is not exploded in a single task.
    """
    page_counts = searches.where("imoveis IS NOT NULL").selectExpr(
        "search_id",
        """format_string('%s/%s/%s/%s/?transacao=%s&pagina=', base_url, transacao, categoria, localidade, transacao)
           AS address""",
        f"{page_count('imoveis', round_up)} AS pages",
    )
    chunks = with_columns(
        page_counts, first_page=f"explode(sequence(1L, pages, {_PAGES_PER_CHUNK}))"
    )
    chunks = repartition_by_keys(chunks, ["search_id", "first_page"])
    pages = with_columns(
        chunks,
        pagina=f"explode(sequence(first_page, least(first_page + {_PAGES_PER_CHUNK - 1}, pages)))",
    )
    return pages.selectExpr(
        "search_id", "pagina", "concat(address, pagina) AS page_url"
    )


def pending_pages(planned: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the planned result pages with no successful fetch, along with their attempt count and last error."""
    page_keys = ["search_id", "pagina"]
    attempts = fetches.selectExpr(
        *page_keys, "fetch_id", "fetched_at", "erro", f"{_IS_SUCCESS} AS done"
    ).groupBy(*page_keys)
    history = attempts.agg(
        *to_named_columns(
            done="bool_or(done)", attempts="count(*)", last_error=_LAST_ERROR
        )
    )
    pending = planned.join(history, page_keys, "left").where("done IS NOT TRUE")
    return pending.selectExpr(
        *page_keys, "page_url", "coalesce(attempts, 0) AS attempts", "last_error"
    )


def pending_adverts(
    cards: DataFrame, fetches: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the advert URLs with neither a successful fetch nor a scraped record. `cards` must have `data_completa`."""
    cards_by_url = cards.where("url_imovel IS NOT NULL").groupBy("url_imovel")
    links = cards_by_url.agg(
        *to_named_columns(cards="count(*)", first_seen="min(data_completa)")
    )
    attempts = fetches.selectExpr(
        "url_imovel", "fetch_id", "fetched_at", "erro", f"{_IS_SUCCESS} AS done"
    ).distinct()
    history = attempts.groupBy("url_imovel").agg(
        *to_named_columns(
            done="bool_or(done)", attempts="count(*)", last_error=_LAST_ERROR
        )
    )
    scraped_urls = records.selectExpr(
        "explode(array(url_imovel, url)) AS url_imovel"
    ).distinct()
    unscraped = links.join(scraped_urls, "url_imovel", "left_anti").join(
        history, "url_imovel", "left"
    )
    return unscraped.where("done IS NOT TRUE").selectExpr(
        "url_imovel",
        "cards",
        "first_seen",
        "coalesce(attempts, 0) AS attempts",
        "last_error",
    )
