"""Builders for synthetic HTML pages that mimic the listing site's markup."""

from html import escape

_TEXT_CLASS = "l-text l-u-color-neutral-28 l-text--variant-"

# Decoy markup inside a script and an HTML comment, which extractors must ignore.
DECOY_HTML = """<script>var t = '<div class="listing-wrapper__content"><div class="amenities-list">'</script>
<!-- <div class="result-wrapper__title">77 imóveis</div> -->"""


def search_page(title: str) -> str:
    second_title = '<div class="result-wrapper__title">9</div>'
    return f'{DECOY_HTML}<div class="wide result-wrapper__title"><h1>{title}</h1></div>{second_title}'


def card(url: str, advert_id: str = "1", inner: str = "") -> str:
    link = f'<a class="x ListingCard_result-card__Pumtx" data-id="{advert_id}" href="{escape(url)}">'
    return f"<div>{link}{inner}</a></div>"


def result_page(*children: str) -> str:
    return f'{DECOY_HTML}<div class="listing-wrapper__content">{"".join(children)}</div>{card("/outside")}'


def price(text: str) -> str:
    return f'<p class="{_TEXT_CLASS}display-regular l-text--weight-bold price-info-value">{text}</p>'


def amenity(key: str | None, text: str) -> str:
    itemprop = "" if key is None else f'itemprop="{escape(key)}"'
    return f'<p class="{_TEXT_CLASS}body-small l-text--weight-regular amenities-item" {itemprop}><i></i>{text}</p>'


def amenities(*items: str) -> str:
    return f'<div class="amenities-list">{"".join(items)}</div>'


def fee(text: str) -> str:
    return f'<span class="{_TEXT_CLASS}body-regular l-text--weight-bold undefined">{text}</span>'


def address(text: str) -> str:
    return f'<p class="{_TEXT_CLASS}body-regular l-text--weight-bold address-info-value">{text}</p>'
