"""Extract tables from stored HTML: advert counts from searches, cards from result pages and records from advert pages.

Each page is parsed once, in the task that reads it. Only the extracted values are shuffled.
"""

from collections.abc import Mapping
from typing import NamedTuple
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame

from morada.functions.dates import LOCAL_ZONE, to_local_date
from morada.functions.parsing import parse_digits
from morada.functions.sql import with_columns, comma_separated, to_named_columns
from morada.operators.markup import (
    Selector,
    iter_child_nodes,
    find,
    find_all,
    parse_page,
    get_text,
)
from morada.operators.quarantine import QuarantineResult, try_map_column

# Selectors for the elements that hold each field on the listing site.
RESULT_TITLE = Selector("div", "result-wrapper__title")
CARD_LIST = Selector("div", "listing-wrapper__content")
CARD_LINK = Selector("a", "ListingCard_result-card__Pumtx")
CARD_BADGE = Selector("div", "l-tag-card__content")
CARD_LOCATION = Selector("section", "card__location overflow-hidden")
CARD_DESCRIPTION = Selector("p", "ListingCard_card__description__slBTG")
PRICE = Selector(
    "p",
    "l-text l-u-color-neutral-28 l-text--variant-display-regular l-text--weight-bold price-info-value",
)
AMENITY_LIST = Selector("div", "amenities-list")
AMENITY = Selector(
    "p",
    "l-text l-u-color-neutral-28 l-text--variant-body-small l-text--weight-regular amenities-item",
)
FEE = Selector(
    "span",
    "l-text l-u-color-neutral-28 l-text--variant-body-regular l-text--weight-bold undefined",
)
ADDRESS = Selector(
    "p",
    "l-text l-u-color-neutral-28 l-text--variant-body-regular l-text--weight-bold address-info-value",
)


class CardField(NamedTuple):
    """Extraction rule for a card field: the text of the element at `path`, or its `attribute` if given."""

    path: tuple[Selector, ...]
    attribute: str | None = None


CARD_FIELDS = {
    "id_imovel": CardField((CARD_LINK,), "data-id"),
    "url_imovel": CardField((CARD_LINK,), "href"),
    "destaque": CardField((CARD_BADGE,)),
    "bairro": CardField((CARD_LOCATION, Selector("h2"))),
    "endereco": CardField((CARD_LOCATION, Selector("p"))),
    "descricao": CardField((CARD_DESCRIPTION,)),
}
LINK_FIELDS = {name: CARD_FIELDS[name] for name in ("id_imovel", "url_imovel")}


def count_adverts(searches: DataFrame, title: Selector = RESULT_TITLE) -> DataFrame:
    """Replace each search's `content` with `imoveis`, parsed from the digits in its title (null if there are none)."""
    parsed = try_map_column(searches, _read_title, "content", "string", args=[title])
    return with_columns(parsed, imoveis=parse_digits("result")).drop(
        "result", "failure"
    )


def extract_cards(
    pages: DataFrame,
    fields: Mapping[str, CardField] = CARD_FIELDS,
    keep_empty_pages: bool = False,
) -> DataFrame:
    """Explode each page into one row per child node of its card list, keeping the page's other columns.

    `anuncio_pagina` is the node's zero-based position. Banners and whitespace between cards also count
    as nodes, with all fields null. Failed pages and pages without a card list are dropped, unless
    `keep_empty_pages` is set, in which case each produces one row with a null position.
    """
    pages = (
        _nullify_failed_content(pages)
        if keep_empty_pages
        else pages.where("erro IS NULL AND content IS NOT NULL")
    )
    card_schema = (
        f"array<struct<{comma_separated(f'{name}: string' for name in fields)}>>"
    )
    parsed = try_map_column(
        pages, _read_cards, "content", card_schema, args=[tuple(fields.values())]
    )
    explode_fn = "posexplode_outer" if keep_empty_pages else "posexplode"
    cards = parsed.selectExpr(
        "* EXCEPT (result, failure)", f"{explode_fn}(result) AS (position, card)"
    )
    return cards.selectExpr(
        "* EXCEPT (position, card)", "bigint(position) AS anuncio_pagina", "card.*"
    )


def add_extraction_date(
    df: DataFrame, timestamp_col: str = "fetched_at", zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add `data_completa`, the local date on which each row was fetched."""
    return with_columns(df, data_completa=to_local_date(timestamp_col, zone))


def summarize_card_health(pages: DataFrame) -> DataFrame:
    """Count failed pages, empty pages and missing card fields per day, to detect blocking and markup changes."""
    nodes = extract_cards(
        pages.select("fetch_id", "fetched_at", "content", "erro"), keep_empty_pages=True
    )
    null_checks = {
        "no_id": "id_imovel",
        "no_bairro": "bairro",
        "no_endereco": "endereco",
        "no_descricao": "descricao",
    }
    is_card = "url_imovel IS NOT NULL"
    is_first_row = "coalesce(anuncio_pagina, 0) = 0"
    return nodes.groupBy(*to_named_columns(day=to_local_date("fetched_at"))).agg(
        *to_named_columns(
            pages=f"count_if({is_first_row})",
            failed_pages="count(erro)",
            empty_pages=f"count_if({is_first_row}) - count(erro) - count(DISTINCT if({is_card}, fetch_id, NULL))",
            nodes="count(anuncio_pagina)",
            cards="count(url_imovel)",
            distinct_urls="count(DISTINCT url_imovel)",
            promoted=f"count_if({is_card} AND destaque IS NOT NULL)",
            **{
                name: f"count_if({is_card} AND {field} IS NULL)"
                for name, field in null_checks.items()
            },
        )
    )


def extract_details(pages: DataFrame, copy_key: str | None = None) -> DataFrame:
    """Parse the HTML in `content` into the advert's record, a map from field name to text.

    Each row has either a record or a fetch or parse error in `erro`.
    If `copy_key` is given, rows are deduplicated on it within each task before parsing.
    """
    parsed = try_map_column(
        _nullify_failed_content(pages),
        _read_details,
        "content",
        "map<string, string>",
        copy_key=copy_key,
    )
    return with_columns(
        parsed, content="result", erro="coalesce(erro, failure)"
    ).select(*pages.columns)


def split_failures(fetches: DataFrame) -> QuarantineResult:
    """Split fetches into successes and failures. Any non-null `erro`, even an empty string, is a failure."""
    return QuarantineResult(
        fetches.where("erro IS NULL").drop("erro"),
        fetches.where("erro IS NOT NULL").drop("content"),
    )


def count_card_links(list_class: str, link_class: str, html: str | None) -> int:
    """Count the advert links on a result page. Raise `LookupError` if the page has no card list."""
    card_list = find(parse_page(html), Selector("div", list_class))
    if card_list is None:
        raise LookupError(f"no div with class {list_class}")
    return sum(1 for _ in find_all(card_list, Selector("a", link_class)))


def _nullify_failed_content(pages: DataFrame) -> DataFrame:
    return with_columns(pages, content="if(erro IS NULL, content, NULL)")


def _read_title(title: Selector, html: str | None) -> str | None:
    return get_text(find(parse_page(html), title))


def _read_cards(fields: tuple[CardField, ...], html: str | None) -> list[tuple]:
    card_list = find(parse_page(html), CARD_LIST)
    if card_list is None:
        return []
    return [
        tuple(_read_field(card, field) for field in fields)
        for card in iter_child_nodes(card_list)
    ]


def _read_field(card: Element | None, field: CardField) -> str | None:
    element = find(card, *field.path)
    return (
        element.get(field.attribute)
        if field.attribute and element is not None
        else get_text(element)
    )


def _read_details(html: str | None) -> list[tuple[str, str | None]]:
    """Extract an advert's fields. Fees are unlabelled, so assume the first is the building fee and the second the tax."""
    page = parse_page(html)
    fees = find_all(page, FEE)
    candidates = [
        ("preco", find(page, PRICE)),
        *(
            (amenity.get("itemprop"), amenity)
            for amenity in find_all(find(page, AMENITY_LIST), AMENITY)
        ),
    ]
    elements = {
        key: element
        for key, element in candidates
        if key is not None and element is not None
    }
    elements.update(
        condominio=next(fees, None), iptu=next(fees, None), endereco=find(page, ADDRESS)
    )
    return [(key, get_text(element)) for key, element in elements.items()]
