"""Tests for crawl planning, storage and extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from morada.operators.extraction import extract_details
from morada.operators.quarantine import QuarantineResult, map_with_quarantine
from morada.plans import crawl
from morada.sources.crawl_store import read_crawl, write_crawl
from morada.sources.tables import read_table, write_table
from tests import pages
from tests.pages import card, result_page, search_page
from tests.support import at, make_df, table, collect_tuples, write_inputs


def test_search_result_counts(spark, tmp_path):
    titles = [
        "0 imóveis",
        "199",
        "200",
        "<b>10.064</b><!-- 1 --> imóveis",
        "35 com 2 quartos m&#178;",
        "nada",
        "9" * 20,
    ]
    searches = [{"content": search_page(title)} for title in titles] + [
        {"content": pages.DECOY_HTML},
        {"status": 403},
    ]
    counts_df = crawl.search_result_counts(
        spark, write_inputs(tmp_path, searches=searches)
    )
    assert collect_tuples(
        counts_df, "search_id", "imoveis", "paginas", "paginas_round_up"
    ) == [
        (1, 0, 1, 1),
        (2, 199, 1, 2),
        (3, 200, 2, 2),
        (4, 10064, 100, 101),
        (5, 352, 3, 4),
        *((search_id, None, None, None) for search_id in (6, 7, 8, 9)),
    ]


def test_frontier_lists_every_page_and_overwrites_previous_output(spark, tmp_path, out):
    large_input_dir = write_inputs(
        tmp_path / "huge", searches=[{"content": search_page("2.500.199")}]
    )
    assert collect_tuples(
        crawl.crawl_frontier(spark, large_input_dir, out), "pagina"
    ) == [(page,) for page in range(1, 25_002)]

    small_input_dir = write_inputs(
        tmp_path / "small", searches=[{"content": search_page("250")}, {"status": 403}]
    )
    url_prefix = (
        "https://site.example/aluguel/imoveis/qb+porto/?transacao=aluguel&pagina="
    )
    assert collect_tuples(crawl.crawl_frontier(spark, small_input_dir, out)) == [
        (1, 1, url_prefix + "1"),
        (1, 2, url_prefix + "2"),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{out}/unsized_searches.parquet"), "search_id", "status"
    ) == [(2, 403)]
    assert crawl.crawl_frontier(spark, small_input_dir, out, round_up=True).count() == 3


def test_resume_result_crawl_returns_pending_pages(spark, tmp_path):
    input_dir = write_inputs(tmp_path, searches=[{"content": search_page("400")}])
    assert collect_tuples(
        crawl.resume_result_crawl(spark, input_dir), "pagina", "attempts"
    ) == [(1, 0), (2, 0), (3, 0), (4, 0)]

    fetches = [
        {"pagina": 1, "content": "ok"},
        {"pagina": 1, "erro": "later failure", "fetched_at": at(1)},
        {"pagina": 2, "content": "ok", "erro": "", "fetched_at": at(2)},
        {"pagina": 2, "erro": "older", "fetched_at": at(1)},
        {"pagina": 2, "fetched_at": at(3)},
        {"pagina": 3, "content": ""},
        {"pagina": 9, "erro": "unplanned"},
    ]
    pending_df = crawl.resume_result_crawl(
        spark, write_inputs(tmp_path, result_pages=fetches)
    )
    assert collect_tuples(pending_df, "pagina", "attempts", "last_error") == [
        (2, 3, ""),
        (3, 1, None),
        (4, 0, None),
    ]


def test_resume_detail_crawl_returns_pending_urls(spark, tmp_path):
    links = ["/new", "/new", "/failed", "/fetched", "/scraped", "/FETCHED"]
    input_dir = write_inputs(
        tmp_path, result_pages=[{"content": result_page(*map(card, links))}]
    )
    assert crawl.resume_detail_crawl(spark, input_dir).count() == 5

    failed_fetch = {"fetch_id": 1, "url_imovel": "/failed", "erro": "timeout"}
    write_inputs(
        tmp_path,
        detail_pages=[
            failed_fetch,
            failed_fetch,
            {"url_imovel": "/failed", "content": ""},
            {"url_imovel": "/fetched", "content": "ok"},
        ],
        detail_records=[{"url_imovel": "/other", "url": "/scraped"}, {}],
    )
    day = date(2024, 9, 1)
    assert collect_tuples(crawl.resume_detail_crawl(spark, input_dir)) == [
        ("/FETCHED", 1, day, 0, None),
        ("/failed", 1, day, 2, "timeout"),
        ("/new", 2, day, 0, None),
    ]


def test_extract_cards_handles_malformed_pages(spark, tmp_path):
    full_card_body = """<img src=x><div class="l-tag-card__content">\nDestaque\n</div>
        <section class="card__location"><h2>wrong</h2></section>
        <section class="card__location overflow-hidden"><h2>Centro</h2><p></p><p>Ver no mapa</p></section>
        <p class="l-text ListingCard_card__description__slBTG">Sol &amp; <b>mar</b><br><!-- x -->🌳</i>"""
    bare_link = '<a class="ListingCard_result-card__Pumtx" href="/child-itself"></a>'
    fetches = [
        {
            "content": result_page(
                "\n ",
                card("/a?x=1&y=2", "7", full_card_body),
                "<!--$-->",
                "<hr>",
                bare_link,
            ),
            "fetched_at": at(14),
        },
        {"content": result_page(card("/cut", "8", "CUT")).partition("CUT")[0]},
        {"content": result_page(card("/failed")), "erro": ""},
        {"content": pages.DECOY_HTML},
        {"content": "<![broken"},
        {},
    ]
    day, null_fields = date(2024, 9, 1), (None,) * 6
    assert collect_tuples(
        crawl.extract_cards(spark, write_inputs(tmp_path, result_pages=fetches))
    ) == [
        (1, 1, 0, *null_fields, day),
        (1, 1, 1, "7", "/a?x=1&y=2", "\nDestaque\n", "Centro", "", "Sol & mar🌳", day),
        *((1, 1, position, *null_fields, day) for position in (2, 3, 4)),
        (2, 1, 0, "8", "/cut", None, None, None, None, day),
    ]
    assert collect_tuples(crawl.card_extraction_health(spark, str(tmp_path))) == [
        (day, 6, 1, 3, 6, 2, 2, 1, 0, 1, 1, 1)
    ]


def test_extracted_links_and_prices_match_regex_search(spark, data_dir):
    def read_page_bodies(table_name):
        fetches = collect_tuples(
            read_table(spark, data_dir, table_name).where("erro IS NULL"),
            "fetch_id",
            "content",
        )
        return {
            fetch_id: (content or "").partition("<body>")[2]
            for fetch_id, content in fetches
        }

    def find_paragraphs(tag_suffix, body):
        return re.findall(f"(?s){tag_suffix}>(.*?)(?:</p>|$)", body)

    expected_links = {
        (fetch_id, html.unescape(url))
        for fetch_id, body in read_page_bodies("result_pages").items()
        for first_list in re.split(r'listing-wrapper__content[" ]', body)[1:2]
        for url in re.findall(
            r'ListingCard_result-card__Pumtx[" ][^>]*href="([^"]*)"', first_list
        )
    }
    cards_df = crawl.extract_cards(spark, data_dir).where("url_imovel IS NOT NULL")
    assert (
        set(collect_tuples(cards_df, "fetch_id", "url_imovel"))
        == expected_links
        != set()
    )

    expected_prices = [
        (fetch_id, html.unescape(re.sub("<[^>]*>", "", text)))
        for fetch_id, body in read_page_bodies("detail_pages").items()
        for text in find_paragraphs('itemprop="preco"', body)[-1:]
        or find_paragraphs('price-info-value"', body)[:1]
    ]
    assert (
        collect_tuples(
            crawl.extract_details(spark, data_dir).where("field = 'preco'"),
            "fetch_id",
            "value",
        )
        == expected_prices
        != []
    )


def test_cards_with_details(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        searches=[{}],
        result_pages=[
            {
                "content": result_page(card("/a", "first"), card("/a", "second")),
                "fetched_at": at(5),
            },
            {
                "content": result_page(card("/a", "older"), card("/b", "b")),
                "search_id": 9,
            },
        ],
        detail_records=[
            {"url_imovel": "/a", "content": {"preco": "R$ 2"}, "scraped_at": at(1)},
            {"url_imovel": "/a", "content": {"preco": "R$ 1"}},
            {"url_imovel": "/no-card"},
        ],
    )
    joined_df = crawl.cards_with_details(spark, input_dir)
    assert collect_tuples(
        joined_df, "url_imovel", "id_imovel", "localidade", "record_id", "preco"
    ) == [
        ("/a", "first", "qb+porto", 1, 2.0),
        ("/b", "b", None, None, None),
    ]


def test_extract_details_handles_malformed_pages(spark, tmp_path, out):
    amenity_items = [
        ("POOL", "old"),
        (None, "unnamed"),
        ("POOL", " Piscina "),
        ("pool", "lower"),
        ("iptu", "overruled"),
    ]
    page = (
        pages.DECOY_HTML
        + pages.price("R$ 4.140<!-- -->/m&ecirc;s")
        + pages.price("second")
        + pages.amenities(*(pages.amenity(*item) for item in amenity_items))
        + pages.amenities(pages.amenity("GYM", "second list"))
        + pages.fee("only the tax")
    )
    unclosed_page = (
        pages.price("R$ 1")
        + pages.amenities(pages.amenity("preco", "R$ 2"))
        + pages.address("Rua A")[:-4]
    )
    fetches = [
        {"content": page},
        {"fetch_id": 1, "content": page},
        {"content": unclosed_page},
        {"content": page, "erro": ""},
        {},
    ]
    details_df = crawl.extract_details(
        spark, write_inputs(tmp_path, detail_pages=fetches), out
    )
    assert collect_tuples(details_df, "fetch_id", "field", "value") == [
        (1, "POOL", " Piscina "),
        (1, "condominio", "only the tax"),
        (1, "endereco", None),
        (1, "iptu", None),
        (1, "pool", "lower"),
        (1, "preco", "R$ 4.140/mês"),
        (3, "condominio", None),
        (3, "endereco", "Rua A"),
        (3, "iptu", None),
        (3, "preco", "R$ 2"),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{out}/details_erros.parquet"), "fetch_id", "erro"
    ) == [
        (4, ""),
        (5, "no content"),
    ]
    assert collect_tuples(
        crawl.extract_amenities(spark, str(tmp_path)), "fetch_id", "amenity"
    ) == [(1, "POOL"), (1, "pool")]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(st.text(min_size=1).map("k{}".format), st.text(), max_size=5),
        min_size=20,
        max_size=30,
    )
)
def test_amenities_round_trip_through_html(spark, records):
    rendered_pages = [
        pages.amenities(
            *(pages.amenity(key, html.escape(text)) for key, text in r.items())
        )
        for r in records
    ]
    extracted_df = extract_details(
        table(spark, "detail_pages", ({"content": page} for page in rendered_pages))
    )
    default_fields = {"condominio": None, "iptu": None, "endereco": None}
    assert [
        dict(content)
        for _, content in collect_tuples(extracted_df, "fetch_id", "content")
    ] == [r | default_fields for r in records]


def test_blocked_page_does_not_replace_earlier_listing(spark, tmp_path, out):
    fetches = [
        {"content": pages.price("R$ 1") + pages.address("Rua A")},
        {
            "content": pages.price("R$ 2")
            + pages.amenities(pages.amenity("floorSize", "70 m²")),
            "transacao": "venda",
        },
        {"content": "<h1>Acesso negado</h1>", "fetched_at": at(9)},
        {"erro": "timeout", "fetched_at": at(9)},
    ]
    listings_df = crawl.pages_to_listings(
        spark, write_inputs(tmp_path, detail_pages=fetches), out
    )
    assert collect_tuples(
        listings_df, "fetch_id", "transacao", "url", "preco", "area", "endereco"
    ) == [(2, "venda", "/a", 2.0, 70.0, None)]
    assert collect_tuples(
        spark.read.parquet(f"{out}/listings_erros.parquet"), "fetch_id"
    ) == [(3,), (4,)]


def test_map_with_quarantine_accepts_arbitrary_function(spark):
    def divide(total, parts):
        return "not a number" if parts == 7 else total // parts

    input_df = make_df(
        spark,
        "key string, n int, parts int",
        [("a", 1, 2), ("a", 2, 0), ("a", 3, None), ("b", 4, 7), ("a", 5, 5)],
    )
    results_df, errors_df = map_with_quarantine(
        input_df, divide, "parts", "bigint", keys=["key"], order=["n"], args=[10]
    )
    assert collect_tuples(results_df) == [("a", 1, 5), ("a", 5, 2)]
    assert collect_tuples(errors_df.where("erro != ''"), "key", "n") == [
        ("a", 3),
        ("b", 4),
    ]


def test_link_counts_with_quarantine(spark, tmp_path):
    fetches = [
        {"content": result_page(card("/a"), card("/a")), "erro": "ignored"},
        {},
        {"content": pages.DECOY_HTML},
    ]
    fetches.append({"content": result_page(), "pagina": 2})
    counts_df = crawl.map_with_quarantine(
        spark, write_inputs(tmp_path, result_pages=fetches)
    )
    assert collect_tuples(counts_df, "fetch_id", "failed", "links") == [
        (1, False, 2),
        (3, True, None),
        (4, False, 0),
    ]


@pytest.mark.parametrize("present", ["crawl", "crawl_erros"])
def test_partially_written_crawl_loads_as_empty(spark, out, present):
    results_df = make_df(spark, "url string, content string", [("/a", "x")])
    errors_df = make_df(spark, "url string, erro string", [])
    schemas = results_df.schema.toDDL(), errors_df.schema.toDDL()
    write_table(results_df, out, present)
    partial_crawl = read_crawl(spark, out, "crawl", *schemas)
    assert [(df.schema, df.count()) for df in partial_crawl] == [
        (results_df.schema, 0),
        (errors_df.schema, 0),
    ]

    write_crawl(QuarantineResult(results_df, errors_df), out, "crawl")
    assert [collect_tuples(df) for df in read_crawl(spark, out, "crawl", *schemas)] == [
        [("/a", "x")],
        [],
    ]
