"""Address normalisation and parsing for matching."""

import functools
import unicodedata

from morada.functions.sql import comma_separated, literal, null_if_empty

# Abbreviations of street types, neighbourhood types and titles, normalised as in an address key.
ABBREVIATIONS = {
    "al": "alameda",
    "av": "avenida",
    "cel": "coronel",
    "dr": "doutor",
    "dra": "doutora",
    "eng": "engenheiro",
    "est": "estrada",
    "estr": "estrada",
    "jd": "jardim",
    "pc": "praca",
    "pca": "praca",
    "pq": "parque",
    "prof": "professor",
    "profa": "professora",
    "r": "rua",
    "rod": "rodovia",
    "sta": "santa",
    "sto": "santo",
    "trav": "travessa",
    "tv": "travessa",
    "vl": "vila",
}

_LAST_DECOMPOSABLE = 0x2FA1D
# Text irrelevant to geocoding: parenthesised notes, unit and block numbers, "s/n" (no number) and a trailing state code.
_ADDRESS_NOISE_PATTERN = r" ?\([^()]*\)|\b(?:ap|apt|apto|bl|bloco|casa|sala|loja)\.? ?[0-9]+\w?\b|\bs/n\w?\b|(?: ?[-/,] ?)[a-z]{2}(?= ?\(|\z)"
_HOUSE_NUMBER_PATTERN = r"(?:n\D?\.? ?)?([0-9]{1,5})[a-z]?"


def address_key(address: str) -> str:
    """Normalise an address by stripping accents, lowercasing and collapsing whitespace; null if the result is empty.

    Spark has no function for Unicode decomposition, so composed characters use a translation table. Latin-1
    text, which covers nearly all input, takes a fast path that produces the same key.
    """
    latin1_key = f"regexp_replace(lower(translate({address}, {_build_translate_args(0xFF)})), '  +', ' ')"
    decomposed = _decompose_hangul(
        f"translate({address}, {_build_translate_args(_LAST_DECOMPOSABLE)})"
    )
    unicode_key = rf"regexp_replace(lower(regexp_replace({decomposed}, r'\pM+', '')), r'(?U)\s+', ' ')"
    return null_if_empty(
        rf"trim(if({address} RLIKE r'\A[\x00-\xFF]*+\z', {latin1_key}, {unicode_key}))"
    )


def strip_house_number(key: str) -> str:
    """Remove the house number that precedes the neighbourhood in an address key; null if the result is empty."""
    return null_if_empty(rf"regexp_replace({key}, r'(?s)\A(.*?), [0-9]+(?= - )', '$1')")


def tokenize_address(key: str) -> str:
    """Split an address key on commas and spaced dashes, removing noise and expanding abbreviations."""
    cleaned = rf"regexp_replace(regexp_replace({key}, r'{_ADDRESS_NOISE_PATTERN}', ''), r'(?<=[0-9])\.(?=[0-9]{{3}})', '')"
    abbreviations = comma_separated(
        literal(word) for pair in ABBREVIATIONS.items() for word in pair
    )
    expanded_word = (
        f"coalesce(map({abbreviations})[trim(TRAILING '.' FROM word)], word)"
    )
    expanded_token = (
        f"array_join(transform(split(trim(piece), ' +'), word -> {expanded_word}), ' ')"
    )
    return f"array_remove(transform(split({cleaned}, ',| - '), piece -> {expanded_token}), '')"


def parse_address_parts(tokens: str) -> dict[str, str]:
    """Extract `town`, `neighbourhood` and `readings` (street and number candidates) from `tokenize_address` output.

    The last name token is the town, the second to last the neighbourhood and the first the street. A token in
    two of these positions is returned for both. A trailing number in the street may be part of its name,
    so both interpretations are returned as candidates.
    """
    house_number = rf"int(nullif(regexp_extract(get({tokens}, 1), r'\A{_HOUSE_NUMBER_PATTERN}\b', 1), ''))"
    name_tokens = rf"filter({tokens}, (piece, i) -> i = 0 OR piece NOT RLIKE r'\A{_HOUSE_NUMBER_PATTERN}\b')"
    street = f"get({tokens}, 0)"
    street_name, trailing_number = (
        rf"nullif(regexp_extract({street}, r'\A(.+?) {_HOUSE_NUMBER_PATTERN}\z', {n}), '')"
        for n in (1, 2)
    )
    return {
        "town": f"try_element_at({name_tokens}, -1)",
        "neighbourhood": f"try_element_at({name_tokens}, -2)",
        "readings": f"""array(
            struct({street} AS street, {house_number} AS number),
            struct(if({house_number} IS NULL, {street_name}, NULL) AS street, int({trailing_number}) AS number))""",
    }


@functools.cache
def _build_translate_args(last_code_point: int) -> str:
    """Build the `translate` arguments that map composed characters to their base and whitespace to spaces."""
    replacements = dict.fromkeys("\t\n\v\f\r\x85\xa0", " ")
    for character in filter(
        unicodedata.decomposition, map(chr, range(last_code_point + 1))
    ):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character:
            replacements[character] = base
    return (
        f"{literal(''.join(replacements))}, {literal(''.join(replacements.values()))}"
    )


def _decompose_hangul(text: str) -> str:
    """Decompose Hangul syllables into jamo arithmetically. No other characters decompose into multiple letters."""
    syllable_index = "(ascii(c) - 44032)"
    jamo_codes = f"array(4352 + {syllable_index} DIV 588, 4449 + {syllable_index} % 588 DIV 28, 4519 + {syllable_index} % 28)"
    decomposed = f"decode(unhex(array_join(transform(array_remove({jamo_codes}, 4519), code -> hex(code)), '')), 'UTF-16BE')"
    return f"array_join(transform(split({text}, ''), c -> if({syllable_index} BETWEEN 0 AND 11171, {decomposed}, c)), '')"
