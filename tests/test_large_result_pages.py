"""Tests for result pages too large to parse in a single batch. All pages are synthetic."""

from morada.plans import crawl
from tests.pages import card, result_page
from tests.support import at, collect_tuples, write_inputs


def test_keeps_latest_card_across_separately_parsed_pages(spark, tmp_path):
    pages = [
        result_page(card("/shared", str(n)), card(f"/{n}", str(n))) + " " * 40_000 * n
        for n in range(40)
    ]
    fetches = [
        {"fetch_id": n, "fetched_at": at(n), "content": page}
        for n, page in enumerate(pages)
    ]
    input_dir = write_inputs(
        tmp_path, result_pages=fetches, searches=[], detail_records=[]
    )
    expected = [("/shared", "39"), *((f"/{n}", str(n)) for n in range(40))]
    assert collect_tuples(
        crawl.cards_with_details(spark, input_dir), "url_imovel", "id_imovel"
    ) == sorted(expected)
