"""Tests for column functions, using edge cases and plain Python reference implementations."""

import math
import random
import sys
import unicodedata
from datetime import UTC, date, datetime

import numpy as np
import pytest

from morada.functions import addresses, dates, geometry, metrics, parsing
from morada.functions.sql import literal, to_named_columns
from tests.support import evaluate, make_df

# Input text, followed by its expected value when parsed as money, area, count, count or zero, and flag.
PARSING_CASES = [
    ("R$ 1.500/mês", 1500.0, None, 1500, 1500, True),
    ("R$\u00a01.250.000", 1250000.0, None, 1250000, 1250000, True),
    ("R$ 1.234,56", 1234.56, None, 123456, 123456, True),
    ("1500.50", 150050.0, 1500.5, 150050, 150050, True),
    ("R$ 300/dia", None, None, 300, 300, True),
    ("Sob consulta", None, None, None, 0, True),
    ("70,5 m²\n", None, 70.5, 705, 705, True),
    ("1.200 m²", None, 1.2, 1200, 1200, True),
    ("1.200,5 m²", None, None, 12005, 12005, True),
    ("50 - 70 m²", None, None, None, 0, True),
    ("12º andar", None, None, 12, 12, True),
    ("-5,", -5.0, -5.0, None, 0, True),
    ("1e3", 1000.0, 1000.0, 13, 13, True),
    ("1e999", None, None, 1999, 1999, True),
    ("10f", None, None, 10, 10, True),
    ("nan", None, None, None, 0, True),
    ("١٢", None, None, None, 0, True),
    ("9" * 20, 1e20, 1e20, None, 0, True),
    ("0" * 30 + "7", 7.0, 7.0, 7, 7, True),
    (" ", None, None, None, 0, True),
    ("", None, None, None, 0, False),
    (None, None, None, None, 0, False),
]
PARSERS = [
    parsing.parse_money,
    parsing.parse_area,
    parsing.parse_count,
    parsing.parse_count_or_zero,
    parsing.parse_flag,
]


@pytest.mark.parametrize("rule", PARSERS)
def test_parsing_rules(spark, rule):
    texts, *expected = zip(*PARSING_CASES, strict=True)
    assert evaluate(spark, rule("x"), texts) == list(expected[PARSERS.index(rule)])


def test_area_with_thousands_separators(spark):
    texts = ["1.200 m²", "1.200,5 m²", "70,5 m²", "70 m2"]
    assert evaluate(spark, parsing.parse_area("x", thousands=True), texts) == [
        1200.0,
        1200.5,
        70.5,
        None,
    ]


def test_property_type_is_matched_by_priority_not_position(spark):
    urls = [
        "/terreno-lote-condominio",
        "/sala-conjunto",
        "/casa-de-condominio",
        "/APARTAMENTO",
        None,
    ]
    property_types = evaluate(spark, parsing.extract_property_type("x"), urls)
    assert property_types == ["condominio", "conjunto", "casa", None, None]
    expected_uses = [
        "residencial",
        "comercial",
        "residencial",
        "nao_identificado",
        "nao_identificado",
    ]
    assert (
        evaluate(spark, parsing.classify_property_use("x"), property_types)
        == expected_uses
    )


def test_address_key_matches_unicode_decomposition(spark):
    def normalize_address(text):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", text)
            if not unicodedata.category(c).startswith("M")
        )
        return " ".join(unaccented.lower().split()) or None

    composed_chars = [
        c
        for c in map(chr, range(0x30000))
        if unicodedata.ucd_3_2_0.normalize("NFD", c) != c
    ]
    texts = [
        "".join(composed_chars[start : start + 50])
        for start in range(0, len(composed_chars), 50)
    ]
    texts += [
        " Praça  SÃO\u00a0João,\t12\n",
        "Sa\u0303o Joa\u0303o",
        "1º ANDAR ½ Øß",
        "\u2003\u0301",
        "",
        "rua 🌳 É",
    ]
    assert evaluate(spark, addresses.address_key("x"), [*texts, None]) == [
        *map(normalize_address, texts),
        None,
    ]


def test_parse_address_parts(spark):
    parts = addresses.parse_address_parts(addresses.tokenize_address("x"))
    ambiguous_candidates = [
        ("avenida beira-mar 1500", None),
        ("avenida beira-mar", 1500),
    ]
    cases = {
        "rua 7 de maio, 12 - centro, porto belo - qb": (
            [("rua 7 de maio", 12)],
            "centro",
            "porto belo",
        ),
        "av. beira-mar 1500 ap 3 - vila nova, porto (portao azul)": (
            ambiguous_candidates,
            "vila nova",
            "porto",
        ),
        "rua 7 de maio - centro, porto - qb": (
            [("rua 7 de maio", None)],
            "centro",
            "porto",
        ),
        "r alta, s/n - centro, porto/qb": ([("rua alta", None)], "centro", "porto"),
        "centro, porto belo - qb": ([("centro", None)], "centro", "porto belo"),
        "sem endereco": ([("sem endereco", None)], None, "sem endereco"),
    }
    parsed_addresses = evaluate(
        spark,
        f"struct({', '.join(f'{part} AS {name}' for name, part in parts.items())})",
        cases,
    )
    for address, expected in zip(parsed_addresses, cases.values(), strict=True):
        candidates = [
            (candidate["street"], candidate["number"])
            for candidate in address["readings"]
            if candidate["street"]
        ]
        assert (candidates, address["neighbourhood"], address["town"]) == expected


def test_log_timestamps_require_valid_datetime_and_utc_offset(spark):
    instant = datetime(2024, 10, 2, 11, 15, 40, 250000, UTC)
    valid = [
        " 2024-10-02 08:15:40.25-03:00\r\n",
        "2024-10-02 07:45:40.250-0330",
        "2024-10-02 11:15:40.250000Z",
    ]
    valid.append("2024-10-03 07:15:40.25+20:00")
    invalid = [
        "2024-02-30 08:15:40.2Z",
        "2024-10-02 24:00:00.0Z",
        "2024-10-02 08:15:40Z",
        "2024-10-02 08:15:40.25",
    ]
    invalid += [
        "2024-10-02 08:15:40.1234567Z",
        "2024-10-02 08:15:40.2+03:60",
        "0000-01-01 00:00:00.0Z",
        "",
        None,
    ]
    assert evaluate(spark, dates.parse_log_timestamp("x"), valid + invalid) == [
        instant
    ] * len(valid) + [None] * len(invalid)


def test_dates_and_banners_use_sao_paulo_time_zone(spark):
    instants = [
        datetime(2024, 3, 6, 2, 59, 59, 999999, UTC),
        datetime(2024, 9, 29, 5, 30, tzinfo=UTC),
        None,
    ]
    assert evaluate(spark, dates.to_local_date("x"), instants, "timestamp") == [
        date(2024, 3, 5),
        date(2024, 9, 29),
        None,
    ]
    assert evaluate(
        spark, dates.format_freshness_banner("x"), instants, "timestamp"
    ) == [
        "Última atualização: 05 de março de 2024, 23:59:59",
        "Última atualização: 29 de setembro de 2024, 02:30:00",
        "Não atualizado ainda",
    ]


def test_unproject_inverts_exact_projection_within_a_millimetre(spark):
    """The reference forward projection numerically integrates the meridian arc at a complex latitude."""
    zone = geometry.UTM_23S
    e = math.sqrt((2 - 1 / zone.inverse_flattening) / zone.inverse_flattening)
    nodes, weights = np.polynomial.legendre.leggauss(40)

    def project(longitude, latitude):
        sin_lat = math.sin(math.radians(latitude))
        mercator = complex(
            math.atanh(sin_lat) - e * math.atanh(e * sin_lat),
            math.radians(longitude - zone.central_meridian),
        )
        phi = 0j
        for _ in range(20):
            phi = np.arcsin(np.tanh(mercator + e * np.arctanh(e * np.sin(phi))))
        arc = (
            phi / 2 * (weights @ (1 - (e * np.sin(phi * (nodes + 1) / 2)) ** 2) ** -1.5)
        )
        offset_m = zone.scale * zone.semi_major_axis * (1 - e * e) * arc
        return {
            "x": zone.false_easting + offset_m.imag,
            "y": zone.false_northing + offset_m.real,
        }

    points = [
        (longitude, latitude)
        for longitude in (-65, -48, -45, -43.2, -25)
        for latitude in (-70, -45, -22.9, 0, 8)
    ]
    [[ring]] = evaluate(
        spark,
        geometry.unproject("x"),
        [[[project(*p) for p in points]]],
        geometry.GEOMETRY_TYPE,
    )
    np.testing.assert_allclose(
        [(v["x"], v["y"]) for v in ring], points, rtol=0, atol=1e-9
    )


def test_regression_metrics(spark):
    rows = [
        ("usual", 1.0, 2.0),
        ("usual", 0.0, 1.0),
        ("usual", 5.0, 1.0),
        ("usual", 99.0, None),
    ]
    rows += [("constant", 0.1, 0.2)] * 7
    grouped = (
        make_df(spark, "kind string, y double, guess double", rows)
        .repartition(3)
        .groupBy("kind")
    )
    scores = {
        row.kind: row[1:]
        for row in grouped.agg(
            *to_named_columns(**metrics.regression_metrics("y", "guess"))
        ).collect()
    }
    assert scores["usual"] == pytest.approx((2.0, math.sqrt(6), 1 - 18 / 14, 90.0))
    assert scores["constant"][2] is None


def test_sql_literals_preserve_special_characters(spark):
    for text in ["it's", "a\\n", "${env:HOME}", "50%_\n"]:
        assert evaluate(spark, literal(text), [""]) == [text]
