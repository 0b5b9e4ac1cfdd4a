"""Tests for detail pages too large to parse in a single batch. All pages are synthetic."""

from morada.plans import crawl
from tests.pages import price
from tests.support import at, collect_tuples, write_inputs


def test_records_and_errors_keep_their_fetch_id_across_parse_batches(
    spark, tmp_path, out
):
    fetches = [
        {
            "fetch_id": n,
            "url_imovel": f"/{n % 20}",
            "fetched_at": at(n),
            "content": price(f"R$ {n}") + " " * 40_000 * n,
        }
        for n in range(40)
    ]
    fetches[25]["erro"] = "timeout"
    listings_df = crawl.pages_to_listings(
        spark, write_inputs(tmp_path, detail_pages=fetches), out
    )
    latest_fetch_ids = sorted({5, *range(20, 40)} - {25})
    assert collect_tuples(listings_df, "fetch_id", "url", "preco") == [
        (n, f"/{n % 20}", n) for n in latest_fetch_ids
    ]
    assert collect_tuples(
        spark.read.parquet(f"{out}/listings_erros.parquet"), "fetch_id", "erro"
    ) == [(25, "timeout")]
