"""Parse scraped Brazilian text into numbers, flags and property types. Unparseable text yields null."""

from collections.abc import Mapping, Sequence

from morada.functions.numbers import is_finite
from morada.functions.sql import comma_separated, literal, null_if_empty

# URL keywords that identify a listing's property type, grouped by use and in priority order.
PROPERTY_TYPES = {
    "residencial": ("apartamento", "casa", "condominio"),
    "comercial": ("loja", "conjunto", "sala", "galpao", "laje", "terreno"),
}
UNIDENTIFIED = "nao_identificado"

# A plain cast would also accept "10f" and "nan", and would fail on non-breaking spaces.
_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def parse_decimal(text: str) -> str:
    """Parse a finite number with a decimal comma or point, ignoring surrounding whitespace."""
    matches = f"CAST(regexp_extract_all(replace({text}, ',', '.'), r'{_DECIMAL_PATTERN}') AS ARRAY<DOUBLE>)"
    return f"get(filter({matches}, number -> {is_finite('number')}), 0)"


def parse_money(text: str) -> str:
    """Parse `R$ 1.234,56/mês` as 1234.56. Every dot is treated as a thousands separator."""
    return parse_decimal(f"replace(replace(replace({text}, '/mês'), 'R$'), '.')")


def parse_area(text: str, thousands: bool = False) -> str:
    """Parse `70,5 m²` as 70.5. A dot is a decimal point unless `thousands` is set: `1.200 m²` is 1.2 or 1200."""
    if thousands:
        text = f"replace({text}, '.')"
    return parse_decimal(f"replace({text}, 'm²')")


def parse_digits(text: str) -> str:
    """Concatenate all ASCII digits in a string into a bigint; null if there are none or the value overflows."""
    digits = f"regexp_replace({text}, '[^0-9]+', '')"
    return f"try_cast({null_if_empty(digits)} AS BIGINT)"


def parse_count(text: str) -> str:
    """Parse `2 quartos` as 2. A range such as `1 - 3 quartos` is ambiguous and yields null."""
    return parse_digits(rf"regexp_extract({text}, r'\A[^-]*+\z', 0)")


def parse_count_or_zero(text: str) -> str:
    """Parse a count, defaulting to 0. For fields that listings omit when zero, such as parking spaces."""
    return f"coalesce({parse_count(text)}, 0L)"


def parse_flag(text: str) -> str:
    """Parse an amenity flag: true for any non-empty text, false for empty or null."""
    return f"coalesce({text} != '', false)"


def extract_property_type(
    url: str, types_by_use: Mapping[str, Sequence[str]] = PROPERTY_TYPES
) -> str:
    """Return the highest-priority property type keyword found anywhere in the URL, or null if none matches."""
    keyword_literals = [
        literal(keyword) for keywords in types_by_use.values() for keyword in keywords
    ]
    return (
        "CASE "
        + " ".join(
            f"WHEN contains({url}, {keyword}) THEN {keyword}"
            for keyword in keyword_literals
        )
        + " END"
    )


def classify_property_use(
    property_type: str, types_by_use: Mapping[str, Sequence[str]] = PROPERTY_TYPES
) -> str:
    """Classify a property type as residential, commercial or unidentified."""
    cases = [
        f"WHEN {property_type} IN ({comma_separated(map(literal, keywords))}) THEN {literal(use)}"
        for use, keywords in types_by_use.items()
    ]
    return f"CASE {' '.join(cases)} ELSE '{UNIDENTIFIED}' END"
