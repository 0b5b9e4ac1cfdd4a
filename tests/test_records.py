"""Tests for normalizing and profiling raw records."""

from morada.functions.parsing import parse_count_or_zero, parse_flag, parse_money
from morada.operators.normalization import (
    LISTING_COLUMNS,
    normalize_records,
    parse_columns,
)
from morada.operators.profiling import (
    flatten_cells,
    flatten_columns,
    build_key_catalog,
    audit_parsing,
)
from morada.plans.records import normalize_listings
from morada.sources.tables import read_table
from tests.support import make_df, physical_plan, table, collect_tuples, write_inputs


def test_reads_market_specific_payload_with_case_insensitive_keys(spark):
    records = [
        {
            "url_imovel": "/casa",
            "url": "/loja",
            "content": {"NumberOfBathroomsTotal": "2"},
            "conteudo": {"preco": "9"},
        },
        {
            "transacao": "venda",
            "url": "/loja",
            "content": {"preco": "9"},
            "conteudo": {"preco": "1", "PRECO": "2"},
        },
        {"content": {"Preco": None, "preco": "3", " iptu": "4"}},
        {},
    ]
    listings = normalize_records(table(spark, "detail_records", records))
    assert listings.columns == [
        "record_id",
        "transacao",
        "scraped_at",
        *LISTING_COLUMNS,
    ]
    assert len(LISTING_COLUMNS) == 20
    assert collect_tuples(
        listings,
        "record_id",
        "tipo",
        "preco",
        "iptu",
        "banheiros",
        "vagas_de_carro",
        "piscina",
    ) == [
        (1, "casa", None, None, 2, 0, False),
        (2, "loja", 2.0, None, None, 0, False),
        (3, None, None, None, None, 0, False),
        (4, None, None, None, None, 0, False),
    ]


def test_normalization_avoids_shuffles_and_python_udfs(spark, data_dir):
    plan = physical_plan(
        normalize_records(read_table(spark, data_dir, "detail_records")).where(
            "transacao = 'venda' AND preco > 0"
        )
    )
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert "EqualTo(transacao,venda)" in plan


def test_unused_columns_are_never_parsed(spark, data_dir):
    plan = physical_plan(
        normalize_records(read_table(spark, data_dir, "detail_records")).select("preco")
    )
    assert plan.count("array_position") == plan.count("regexp_") == 1


def test_parse_columns_accepts_non_string_columns(spark):
    typed_df = make_df(
        spark, "price double, parking bigint, pool boolean", [(1.5, 2, True)]
    )
    parsers = {"price": parse_money, "parking": parse_count_or_zero, "pool": parse_flag}
    assert collect_tuples(parse_columns(typed_df, parsers)) == [(1.5, 0, False)]


def test_market_names_round_trip_through_partitioned_table(spark, tmp_path):
    markets = ["", "007", "a/b=c", "temporada é"]
    input_dir = write_inputs(
        tmp_path, detail_records=[{"transacao": market} for market in markets]
    )
    assert collect_tuples(
        normalize_listings(spark, input_dir), "record_id", "transacao"
    ) == list(enumerate(markets, 1))


def test_flattens_structs_and_maps(spark):
    nested_df = make_df(
        spark,
        "id int, URL string, Search struct<Pages: int, Tags: map<string, string>>",
        [
            (1, "/a", {"Pages": 3, "Tags": {"b": "loses", "B": None, "x.Y": "z"}}),
            (2, None, None),
        ],
    )
    assert collect_tuples(flatten_cells(nested_df, ["id"])) == [
        (1, "search.pages", "3"),
        (1, "search.tags.b", None),
        (1, "search.tags.x.y", "z"),
        (1, "url", "/a"),
    ]
    assert flatten_columns(nested_df, ["id"]).first().asDict() == {
        "id": 1,
        "search.pages": "3",
        "search.tags.b": None,
        "search.tags.x.y": "z",
        "url": "/a",
    }


def test_catalog_counts_each_record_once_across_key_case_variants(spark):
    records = [
        {"content": {"POOL": "", "pool": " ", "Pool": None}},
        {"content": {"POOL": ""}},
        {},
        {"conteudo": {"x": "y"}},
    ]
    catalog = build_key_catalog(table(spark, "detail_records", records))
    assert collect_tuples(
        catalog, "field", "records", "filled", "share", "spellings"
    ) == [("pool", 2, 1, 0.5, 3)]


def test_audit_does_not_count_default_zero_as_parsed(spark):
    raw_values = ["2 vagas", "b", "b", "a", "a", "", None]
    audit = audit_parsing(
        table(
            spark,
            "detail_records",
            ({"content": {"numberOfParkingSpaces": value}} for value in raw_values),
        )
    )
    assert collect_tuples(
        audit.where("column_name IN ('vagas_de_carro', 'iptu')").drop("transacao")
    ) == [
        ("iptu", 7, 0, 0, None, 0),
        ("vagas_de_carro", 1, 1, 5, "a", 2),
    ]
