"""Tests that a page truncated at any offset yields only prefixes of its full values, never comment or tag text."""

import pytest

from morada.operators import extraction
from tests import pages

HIDDEN_CARD = pages.card("/hidden", "hidden")
LISTING_HTML = (
    pages.price("R$ 1.500")
    + pages.amenities(pages.amenity("POOL", "Piscina"))
    + pages.address("Rua A, 1")
)


def title_of(html):
    return [extraction._read_title(extraction.RESULT_TITLE, html)]


def cards_of(html):
    return [
        value
        for card in extraction._read_cards(tuple(extraction.CARD_FIELDS.values()), html)
        for value in card
    ]


def details_of(html):
    return [value for _, value in extraction._read_details(html)]


@pytest.mark.parametrize(
    ("read", "page"),
    [
        (
            title_of,
            '<!-- <b>old</b><div class="result-wrapper__title">555</div> -->'
            + pages.search_page("120 casas"),
        ),
        (
            cards_of,
            pages.result_page(
                f"<!-- <b>old</b>{HIDDEN_CARD} -->",
                pages.card(
                    "/a",
                    "1",
                    '<div class="l-tag-card__content">Novo<i title="a > b"></i></div>',
                ),
            ),
        ),
        (
            details_of,
            f"<!-- <b>old</b>{pages.price('R$ 9')}{pages.fee('R$ 8')} -->{LISTING_HTML}",
        ),
    ],
    ids=["search", "results", "advert"],
)
def test_truncation_at_any_offset_yields_value_prefixes(read, page):
    full_values = [value for value in read(page) if value]
    assert full_values
    for end in range(len(page)):
        for value in filter(None, read(page[:end])):
            assert any(
                full_value.startswith(value) for full_value in full_values
            ), page[:end]


def test_text_before_truncation_is_preserved():
    assert details_of(pages.price("R$ 1.500")[:-1])[0] == "R$ 1.500"
    assert details_of(pages.price("A < B & C&D")[:-4])[0] == "A < B & C&D"
