"""Tests for cleaning, merging and geocoding listings."""

import hashlib
from pathlib import Path

import numpy as np
import pytest

from morada.operators.address_matching import fuzzy_geocode
from morada.operators.geocoding import build_address_lookup
from morada.plans import listings, listings_sql
from morada.sources.batch_table import BatchTable
from morada.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    make_df,
    run_sql,
    collect_tuples,
    write_inputs,
)


def test_geocoding_uses_latest_valid_gazetteer_entry(spark, tmp_path):
    gazetteer = [
        {"endereco": "Rua São João", "longitude": 1.0, "latitude": 1.0},
        {
            "endereco": "RUA SAO  JOAO",
            "longitude": 3.0,
            "latitude": 0.0,
            "updated_at": at(1),
        },
        {
            "endereco": "rua sao joao ",
            "longitude": 2.0,
            "latitude": 9.0,
            "updated_at": at(1),
        },
        {
            "endereco": "Rua São João",
            "longitude": NAN,
            "latitude": 1.0,
            "updated_at": at(2),
        },
        {"endereco": "Rua B", "longitude": 181.0, "latitude": 1.0},
        {"endereco": " ", "longitude": 5.0, "latitude": 5.0},
    ]
    records = [
        {"content": {"Endereco": text}}
        for text in ("rua\u00a0sa\u0303o joão", "Rua B", "RUA B", "Rua C", "", None)
    ]
    input_dir = write_inputs(tmp_path, gazetteer=gazetteer, detail_records=records)
    geocoded_df = listings.geocode_addresses(spark, input_dir)
    assert collect_tuples(geocoded_df, "record_id", "longitude") == [
        (1, 2.0),
        *((record_id, None) for record_id in range(2, 7)),
    ]
    backlog_df = listings.geocode_backlog(spark, input_dir).drop("last_seen")
    assert collect_tuples(backlog_df) == [
        ("rua b", 2, "RUA B", True),
        ("rua c", 1, "Rua C", False),
    ]


def test_free_text_geocoding_falls_back_to_coarser_match_levels(spark, tmp_path):
    address_coords = {
        "Rua Azul, 100": 1.0,
        "Rua Azul, 200": 2.0,
        "Rua Azul, 600": 6.0,
        "Avenida Verde, 5": 7.0,
    }
    gazetteer = [
        {"endereco": f"{a} - Centro, Porto - QB", "longitude": x, "latitude": -x}
        for a, x in address_coords.items()
    ]
    gazetteer.append(
        {
            "endereco": "Rua Azul, 150 - Vila, Porto - QB",
            "longitude": 170.0,
            "latitude": 80.0,
        }
    )
    cases = {
        "Av. Verde, 5 - Centro, Porto - QB (fundos)": ("address", 7.0),
        "Rua Azul, 125 - Centro, Porto - QB": ("number", 1.25),
        "Rua Azull, 125 - Centro, Porto - QB": ("number", 1.25),
        "Rua Azul, 900 - Centro, Porto - QB": ("number", 6.0),
        "Rua Azul - Centro, Porto - QB": ("street", 3.0),
        "Rua Roxa, 1 - Centro, Porto - QB": ("neighbourhood", 2.0),
        "Praia, Porto - QB": ("town", 6.0),
        "Rua Azul, 100 - Centro, Outra - QB": ("none", None),
    }
    input_dir = write_inputs(
        tmp_path,
        gazetteer=gazetteer,
        detail_records=[{"content": {"endereco": text}} for text in cases],
    )
    geocoded = sorted(
        listings.geocode_free_text(spark, input_dir).collect(),
        key=lambda row: -row.confidence,
    )
    assert [
        (row.example, (row.match_level, row.longitude)) for row in geocoded
    ] == list(cases.items())
    assert (geocoded[0].confidence, geocoded[-1].confidence) == (1.0, 0.0)


def test_free_text_geocoding_error_is_bounded_on_holdout_addresses(spark, data_dir):
    addresses_df = build_address_lookup(read_table(spark, data_dir, "gazetteer"))
    holdout_filter = "pmod(xxhash64(address_key), 5) = 0"
    holdout_df = addresses_df.where(holdout_filter).selectExpr(
        "address_key", "longitude AS x", "latitude AS y"
    )
    geocoded = (
        fuzzy_geocode(holdout_df, addresses_df.where(f"NOT {holdout_filter}"))
        .toArrow()
        .to_pandas()
    )
    errors_m = 111_195 * np.hypot(
        (geocoded.longitude - geocoded.x) * np.cos(np.radians(geocoded.y)),
        geocoded.latitude - geocoded.y,
    )
    assert len(geocoded) == holdout_df.count() and errors_m.notna().all()
    assert errors_m.median() < 800 and errors_m.quantile(0.95) < 1600


def test_duplicate_adverts_match_brute_force_transitive_grouping(spark, tmp_path):
    rng = np.random.default_rng(0)
    prices = [
        *np.round(np.exp(rng.uniform(5, 9, 240))),
        100.0,
        105.0,
        110.25,
        115.77,
        NAN,
        0.0,
    ]
    address_variants = ["Rua Á", "rua  a", "Rua B", " ", None]
    rows = [
        {
            "url": f"/{n}",
            "preco": price,
            "area": 50.0,
            "endereco": address_variants[n % 5 * (n < 240)],
            "scraped_at": at(n % 3),
        }
        for n, price in enumerate(prices)
    ]
    input_dir = write_inputs(tmp_path, located_listings=rows)
    duplicates_df = listings.repeated_adverts(spark, input_dir)
    assert_same_rows(
        duplicates_df.toArrow(), run_sql(input_dir, listings_sql.REPEATED_ADVERTS)
    )
    assert collect_tuples(duplicates_df.where("listing_id > 240")) == [
        (241, 241, 3, False),
        (242, 241, 3, False),
        (243, 241, 3, True),
    ]


def test_outliers_are_trimmed_until_convergence(spark, tmp_path, out):
    values = [10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 30.0, 60.0, 1e9, NAN, INF, 0.0, None]
    rows = [{"preco": value, "area": 1.0} for value in values] + [
        {"transacao": "venda", "preco": 5.0, "area": 1.0}
    ]
    input_dir = write_inputs(tmp_path, located_listings=rows)
    history_df = listings.trim_outliers_until_stable(spark, input_dir, out)
    assert_same_rows(
        history_df.toArrow(),
        run_sql(input_dir, listings_sql.TRIM_OUTLIERS_UNTIL_STABLE),
    )
    assert collect_tuples(spark.read.parquet(f"{out}/listings.parquet"), "preco") == [
        (5.0,),
        *zip(values[:6]),
    ]

    listings.remove_outliers(spark, input_dir, out)
    assert collect_tuples(
        spark.read.parquet(f"{out}/listings.parquet/verdict=removed"), "preco"
    ) == [(60.0,), (1e9,)]
    assert spark.read.parquet(f"{out}/listings.parquet/verdict=kept").count() == 8


def test_approx_outlier_fences_are_within_rank_error(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    listings_pdf = (
        read_table(spark, input_dir, "located_listings").toArrow().to_pandas()
    )
    fences = listings.approx_outlier_fences(spark, input_dir).collect()
    assert len(fences) == 8
    for row in fences:
        values = listings_pdf.loc[
            listings_pdf.transacao == row.transacao, row.column_name
        ]
        values = np.sort(values[np.isfinite(values) & (values > 0)])
        assert (row.n, row.outliers) == (
            len(values),
            ((values < row.low_fence) | (values > row.high_fence)).sum(),
        )
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (
                values[int((p - 0.001) * row.n) - 1]
                <= estimate
                <= values[int(np.ceil((p + 0.001) * row.n))]
            )


def test_upsert_recovers_from_partial_write_and_is_idempotent(spark, tmp_path, out):
    existing = [
        {"url": url, "endereco": "Rua A", "preco": 1.0, "longitude": 5.0}
        for url in ("/same", "/moved", "/tie")
    ]
    scraped = [
        {"url_imovel": "/same", "content": {"endereco": "Rua A"}, "scraped_at": at(1)},
        {
            "url_imovel": "/moved",
            "content": {"endereco": "Rua B", "preco": "2"},
            "scraped_at": at(1),
        },
        {"url_imovel": "/tie", "content": {"preco": "2"}},
        {"url_imovel": "/new", "content": {"preco": "2"}},
    ]
    input_dir = write_inputs(
        tmp_path, located_listings=existing, detail_records=scraped
    )
    uncommitted_dir = Path(out, "listings", "000000000001-changes")
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text(
        "made-up remains of a stopped write"
    )
    for _ in range(2):
        assert collect_tuples(
            listings.upsert_listings(spark, input_dir, out),
            "url",
            "action",
            "preco",
            "longitude",
        ) == [
            ("/moved", "updated", 2.0, None),
            ("/new", "inserted", 2.0, None),
            ("/same", "updated", None, 5.0),
            ("/tie", "kept", 1.0, 5.0),
        ]


def test_batch_table_ignores_replays_and_reads_from_latest_snapshot(spark, out):
    schema = "key string, value int"
    table = BatchTable(spark, out, schema, ["key"], snapshot_every=2)
    assert (table.next_batch(), collect_tuples(table.read())) == (0, [])
    for batch_id, rows in enumerate(
        [[("a", 0), ("b", 0), ("c", 0)], [("a", 1)], [("b", 2)]]
    ):
        assert table.commit(make_df(spark, schema, rows), batch_id)
    assert not table.commit(make_df(spark, schema, [("b", 99)]), 2)
    assert (table.next_batch(), collect_tuples(table.read())) == (
        3,
        [("a", 1), ("b", 2), ("c", 0)],
    )
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "000000000001-snapshot",
        "000000000002-changes",
    }


def test_aggregating_table_applies_batches_exactly_once_across_snapshots_and_replays(
    spark, out
):
    schema = "key string, total bigint"
    table = BatchTable(
        spark,
        out,
        schema,
        ["key"],
        2,
        lambda df: df.groupBy("key").sum().toDF(*df.columns),
    )
    for batch_id in range(5):
        for _ in range(2):
            table.commit(
                make_df(spark, schema, [("all", 10**batch_id), (str(batch_id % 2), 1)]),
                batch_id,
            )
    assert collect_tuples(table.read()) == [("0", 3), ("1", 2), ("all", 11_111)]
    assert {Path(file).parent.name[11:] for file in table.read().inputFiles()} == {
        "3-snapshot",
        "4-changes",
    }


def test_funnel_final_counts_match_output_table(spark, data_dir, out):
    listings_df = listings.build_located_listings(spark, data_dir, out)
    funnel_df = spark.read.parquet(f"{out}/funnel.parquet")
    assert collect_tuples(funnel_df, "transacao", "clean_rows") == collect_tuples(
        listings_df.groupBy("transacao").count()
    )


def test_append_only_table_compacts_in_tiers_and_retries_interrupted_compaction(
    spark, out
):
    table = BatchTable(spark, out, "n int", snapshot_every=2)
    for batch_id in range(5):
        table.commit(make_df(spark, "n int", [(batch_id,)]), batch_id)
        if batch_id == 1:
            next(Path(out).glob("*-merged01-*/_SUCCESS")).unlink()
            assert not table.commit(make_df(spark, "n int", [(99,)]), 1) and any(
                Path(out).glob("*-merged01-*/_SUCCESS")
            )
    assert (table.next_batch(), collect_tuples(table.read())) == (
        5,
        [(n,) for n in range(5)],
    )
    assert {Path(file).parent.name[11:21] for file in table.read().inputFiles()} == {
        "3-merged02",
        "4-changes",
    }


def test_fallback_geocoder_matches_most_similar_street_across_address_formats(
    spark, tmp_path, out
):
    address_coords = {
        "Rua Marca, 10": 1.0,
        "Rua Amara, 10": 2.0,
        "Rua Amara, 12": 2.0,
        "Rua Doutor Azul, 1100": 3.0,
    }
    gazetteer = [
        {"endereco": f"{a} - Centro, Porto - QB", "longitude": x, "latitude": x}
        for a, x in address_coords.items()
    ]
    cases = {
        "RUA MARCA, 10 - Centro, Porto - QB": ("exact", 1.0),
        "Rua Marta, 10 - Centro, Porto - QB": ("address", 1.0),
        "Rua Doutor Azul, 1100, Centro, Porto - QB": ("address", 3.0),
        "Rua Doutor Azul, 1100, Porto - QB": ("address", 3.0),
        "Rua Doutor Azul, 1100 - Centor, Porto - QB": ("address", 3.0),
        "R. Dr. Azul, nº 1.100, apto 302, Praia, Portto/QB": ("address", 3.0),
        "Rua Doutor Azul 1100": ("address", 3.0),
        "a combinar": ("none", None),
        None: ("none", None),
    }
    payload = {"preco": "9", "floorSize": "5"}
    owner_records = [
        {"url": f"/{n}", "content": payload | {"endereco": text}}
        for n, text in enumerate(cases)
    ]
    scraped = [
        {"url": "/0", "content": payload},
        {"url": "/dear", "content": payload | {"preco": "90"}},
    ]
    input_dir = write_inputs(
        tmp_path,
        gazetteer=gazetteer[:1],
        street_gazetteer=gazetteer[1:],
        detail_records=scraped,
        owner_records=owner_records,
    )
    listings_df = listings.build_listings_with_fallback(spark, input_dir, out)
    assert [
        row[1:]
        for row in collect_tuples(listings_df, "url", "match_level", "longitude")
    ] == list(cases.values())
    assert collect_tuples(spark.read.parquet(f"{out}/funnel.parquet")) == [
        ("aluguel", 11, 9, 6, 2)
    ]


def test_geocoder_cross_validation_meets_accuracy_thresholds(spark, data_dir):
    geocoded = listings.cross_validate_geocoder(spark, data_dir).toPandas()
    surveyed = (
        build_address_lookup(read_table(spark, data_dir, "street_gazetteer"))
        .toPandas()
        .set_index("address_key")
    )
    key_hashes = geocoded.address_key.map(
        lambda key: int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)
    )
    assert (
        sorted(geocoded.address_key) == sorted(surveyed.index)
        and (geocoded.fold == key_hashes % 5).all()
    )
    assert (
        "exact" not in set(geocoded.match_level)
        and geocoded.confidence.between(0, 1).all()
    )
    assert (geocoded.error_m <= 30).mean() >= 0.5 and (
        geocoded.error_m <= 100
    ).mean() >= 0.9


def test_geocoder_cross_validation_does_not_leak_holdout_coordinates(spark, tmp_path):
    houses = [
        {
            "endereco": f"Rua A, {n} - B, C",
            "longitude": 0.0,
            "latitude": n / 1000 + (n == 20),
        }
        for n in range(41)
    ]
    isolated_house = {
        "endereco": "Rua X, 1 - Y, Zed",
        "longitude": 5.0,
        "latitude": 5.0,
    }
    surveyed = [*houses, *houses, isolated_house, {"endereco": "Rua Q"}]
    input_dir = write_inputs(
        tmp_path, gazetteer=houses[20:21], street_gazetteer=surveyed
    )
    geocoded = {
        row[0]: row[2:]
        for row in collect_tuples(
            listings.cross_validate_geocoder(spark, input_dir, folds=2)
        )
    }
    match_level, *coords, _, error_m = geocoded["rua a, 20 - b, c"]
    assert (len(geocoded), match_level, coords) == (
        42,
        "number",
        pytest.approx([0, 0.02]),
    )
    assert error_m == pytest.approx(111_195, abs=1) and geocoded[
        "rua x, 1 - y, zed"
    ] == ("none", None, None, 0, None)


def test_names_and_coordinates_do_not_leak_between_gazetteer_versions(spark):
    gazetteer = [
        ("rua azul, 10 - centro, porto", 1.0, 1.0, [0, 2]),
        ("rua azul, 10 - centro, serra", 2.0, 2.0, [1, 2]),
    ]
    queries = [
        ("rua azul, 10", 0),
        ("rua azul 10", 1),
        ("rua azul", 2),
        ("rua azul, 10 - centro, portto", 1),
    ]
    addresses_df = make_df(
        spark,
        "address_key string, longitude double, latitude double, years array<bigint>",
        gazetteer,
    )
    geocoded_df = fuzzy_geocode(
        make_df(spark, "address_key string, year bigint", queries),
        addresses_df,
        "year",
        "years",
    )
    assert collect_tuples(geocoded_df, "year", "matched_place", "longitude") == [
        (0, "rua azul, porto", 1.0),
        (1, None, None),
        (1, "rua azul, serra", 2.0),
        (2, None, None),
    ]
