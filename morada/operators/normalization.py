"""Normalize raw detail records into the typed 20-column listing table, using only projections (no shuffles or UDFs)."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from morada.functions.parsing import (
    PROPERTY_TYPES,
    parse_area,
    parse_count,
    parse_count_or_zero,
    parse_flag,
    parse_money,
    extract_property_type,
    classify_property_use,
)
from morada.functions.sql import with_columns, literal, quoted

RENT = "aluguel"
SALE = "venda"

RECORD_URL = "coalesce(url_imovel, url)"
RECORD_PAYLOAD = f"if(transacao = '{RENT}', content, conteudo)"


class Field(NamedTuple):
    """The lowercase payload key and the parsing rule for a listing column."""

    key: str
    rule: Callable[[str], str] | None


# Listing columns extracted from the payload, in schema order, mapped to the source site's keys.
LISTING_FIELDS = {
    "endereco": Field("endereco", None),
    "preco": Field("preco", parse_money),
    "area": Field("floorsize", parse_area),
    "andar": Field("floorlevel", parse_count),
    "quartos": Field("numberofrooms", parse_count),
    "suites": Field("numberofsuites", parse_count),
    "banheiros": Field("numberofbathroomstotal", parse_count),
    "vagas_de_carro": Field("numberofparkingspaces", parse_count_or_zero),
    "valor_condominio": Field("condominio", parse_money),
    "iptu": Field("iptu", parse_money),
    "mobiliado": Field("furnished", parse_flag),
    "piscina": Field("pool", parse_flag),
    "condominio": Field("gated_community", parse_flag),
    "elevador": Field("elevator", parse_flag),
    "jardim": Field("garden", parse_flag),
    "quadra_esportiva": Field("sports_court", parse_flag),
    "academia": Field("gym", parse_flag),
}
LISTING_COLUMNS = ("url", *LISTING_FIELDS, "finalidade", "tipo")


def get_columns_by_rule(*rules: Callable[[str], str]) -> tuple[str, ...]:
    """Return the listing columns parsed by any of the given rules, in schema order."""
    return tuple(name for name, field in LISTING_FIELDS.items() if field.rule in rules)


def conform_records(
    records: DataFrame, url: str = RECORD_URL, payload: str = RECORD_PAYLOAD
) -> DataFrame:
    """Add `url` and one string column per listing field, regardless of which keys the payloads contain.

    Key matching is case-insensitive. If keys differ only in case, the first in code-point order is used.
    """
    entries_df = with_columns(records, _entries=f"sort_array(map_entries({payload}))")
    indexed_df = with_columns(
        entries_df,
        _keys="transform(_entries.key, key -> lower(key))",
        _values="_entries.value",
    )
    field_exprs = {
        name: f"get(_values, int(array_position(_keys, {literal(field.key)})) - 1)"
        for name, field in LISTING_FIELDS.items()
    }
    return with_columns(indexed_df, url=url, **field_exprs).drop(
        "_entries", "_keys", "_values"
    )


def parse_columns(
    df: DataFrame, rules: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Replace string columns with their parsed values, using rules from `morada.functions.parsing`.

    Non-string columns are not parsed. They pass through unchanged, except under `parse_count_or_zero`
    and `parse_flag`, which replace them with their defaults (zero and false).
    """
    parse_exprs = {}
    for name, rule in rules.items():
        if isinstance(df.schema[name].dataType, StringType):
            parse_exprs[name] = rule(quoted(name))
        elif rule in (parse_count_or_zero, parse_flag):
            parse_exprs[name] = rule("string(NULL)")
    return with_columns(df, **parse_exprs)


def classify_listings(
    listings: DataFrame, types: Mapping[str, Sequence[str]] = PROPERTY_TYPES
) -> DataFrame:
    """Add the property type (`tipo`) and property use (`finalidade`), derived from `url`."""
    return with_columns(
        with_columns(listings, tipo=extract_property_type("url", types)),
        finalidade=classify_property_use("tipo", types),
    )


def normalize_records(
    records: DataFrame,
    keep: Sequence[str] = ("record_id", "transacao", "scraped_at"),
    url: str = RECORD_URL,
    payload: str = RECORD_PAYLOAD,
    area_thousands: bool = False,
) -> DataFrame:
    """Normalize raw records to the columns in `keep` followed by the 20 listing columns."""
    rules = {name: field.rule for name, field in LISTING_FIELDS.items() if field.rule}
    rules["area"] = partial(parse_area, thousands=area_thousands)
    return classify_listings(
        parse_columns(conform_records(records, url, payload), rules)
    ).select(*keep, *LISTING_COLUMNS)
