"""Tests for ingesting landing files. All files are synthetic, and many are deliberately corrupted."""

import json
import random
import struct
from pathlib import Path

import numpy as np
import pytest

from morada.plans import deliveries
from morada.plans.deliveries_sql import SCAN_TRAINING_CSV
from morada.sources import json_dumps, price_csv
from morada.sources.tables import read_table
from tests.support import physical_plan, run_sql, table, collect_tuples, write_inputs

HEADER = ",".join(price_csv.HOUSE_FIELDS)
HOUSE_LINE = "100,50,3,1,2,yes,no,no,no,yes,1,no,furnished"
WGS84_PRJ = b'GEOGCS["WGS 84",DATUM["WGS_1984"]]'
UTM_PRJ = b'PROJCS["SIRGAS_2000_UTM_Zone_23S",GEOGCS["GCS_SIRGAS_2000"]]'


def make_file_rows(files: dict) -> list[dict]:
    return [
        {"path": path, "content": text.encode() if isinstance(text, str) else text}
        for path, text in files.items()
    ]


def shp(*shapes) -> bytes:
    """Encode shapes as a .shp file. Each shape is None, a point or a list of rings."""
    body = b""
    for record_no, shape in enumerate(shapes, 1):
        if isinstance(shape, list):
            ring_offsets = np.cumsum([0, *map(len, shape)])
            record = struct.pack(
                f"<i32x2i{len(shape)}i",
                5,
                len(shape),
                ring_offsets[-1],
                *ring_offsets[:-1],
            )
            record += np.concatenate(shape).astype("<f8").tobytes()
        else:
            record = struct.pack("<i2d", 1, *shape) if shape else struct.pack("<i", 0)
        body += struct.pack(">2i", record_no, len(record) // 2) + record
    return struct.pack(">i20xi", 9994, (100 + len(body)) // 2).ljust(100, b"\0") + body


def dbf(columns: list[str], *records: list[str], encoding: str = "utf-8") -> bytes:
    header = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(columns), 1 + 20 * len(columns)
    )
    fields = b"".join(
        struct.pack("11sc4xB15x", name.encode(), b"C", 20) for name in columns
    )
    return (
        header
        + fields
        + b"\r"
        + b"".join(
            b" " + b"".join(v.encode(encoding).ljust(20) for v in r) for r in records
        )
    )


def test_json_dumps_are_loaded_or_rejected_atomically(spark, tmp_path, out):
    valid_dump = """[
        {"url_imovel": 5, "url": "/casa",
         "content": {"preco": "R$ 1", "preco": "R$ 2", "POOL": NaN, "GYM": "NaN", "iptu": 7}},
        {"URL": "/wrong-case", "content": "text", "conteudo": {"preco": "R$ 3"}}]"""
    invalid_dumps = [
        "",
        "[{}",
        "[{}] x",
        "[{}],[{}]",
        "{}",
        "null",
        "[1]",
        "[null]",
        "[{'a': 1}]",
        b'[{"url": "\xe9"}]',
    ]
    files = {
        f"dumps/aluguel/bad-{n}.json": text for n, text in enumerate(invalid_dumps)
    }
    malformed_paths = sorted(files)
    files |= {
        "dumps/aluguel/good.json": valid_dump,
        "dumps/venda/none.json": "[]",
        "dumps/elsewhere.json": "[{}]",
    }
    listings_df = deliveries.load_json_listings(
        spark, write_inputs(tmp_path, landing_files=make_file_rows(files)), out
    )
    assert collect_tuples(
        listings_df, "record_no", "url", "preco", "iptu", "piscina", "academia"
    ) == [
        (0, "/casa", 2.0, None, False, True),
        (1, None, None, None, False, False),
    ]
    assert [
        path
        for path, reason in collect_tuples(
            spark.read.parquet(f"{out}/malformed_dumps.parquet")
        )
        if reason
    ] == malformed_paths


def test_dump_validation_matches_stdlib_json(spark):
    def is_valid(text):
        try:
            value = json.loads(text)
        except ValueError:
            return False
        return isinstance(value, list) and all(
            isinstance(record, dict) for record in value
        )

    original = """[{"url": "a\\u00e9", "x": [1, {"y": true}], "content": {"k": "v", "n": NaN, "m": -1.5e3}},
        {"conteudo": null}]"""
    rng, texts = random.Random(0), []
    for _ in range(4000):
        position = rng.randrange(len(original))
        texts.append(
            original[:position]
            + rng.choice(["", *'[]{},:"\\ \t0ea-.'])
            + original[position + rng.randrange(3) :]
        )
    files_df = table(
        spark,
        "landing_files",
        make_file_rows({f"dumps/a/{n:04}.json": text for n, text in enumerate(texts)}),
    )
    valid_flags = [
        reason is None
        for _, reason in collect_tuples(
            json_dumps.parse_dumps(files_df), "path", "reason"
        )
    ]
    assert [
        text
        for text, valid in zip(texts, valid_flags, strict=True)
        if valid != is_valid(text)
    ] == []


def test_invalid_csv_lines_are_quarantined(spark, tmp_path, out):
    invalid_lines = [
        HOUSE_LINE + ",extra",
        HOUSE_LINE[:-10],
        " " + HOUSE_LINE,
        HOUSE_LINE.replace("yes", "YES"),
        "9" * 19 + HOUSE_LINE,
        '"' + HOUSE_LINE,
    ]
    lines = [HOUSE_LINE, "", '"100"' + HOUSE_LINE[3:], *invalid_lines]
    files = {
        "prices/a.csv": "\r\n".join([HEADER, *lines]),
        "prices/b.csv": f"{HOUSE_LINE}\n{HOUSE_LINE}\n",
        "prices/c.csv": "",
    }
    houses_df = deliveries.scan_training_csv(
        spark, write_inputs(tmp_path, landing_files=make_file_rows(files)), out
    )
    house = (100, 50, 3, 1, 2, True, False, False, False, True, 1, False, "furnished")
    assert collect_tuples(houses_df) == [
        ("prices/a.csv", *house),
        ("prices/a.csv", *house),
        ("prices/b.csv", *house),
    ]
    assert collect_tuples(spark.read.parquet(f"{out}/invalid_lines.parquet")) == sorted(
        ("prices/a.csv", line) for line in invalid_lines
    )


def test_house_price_baseline_matches_least_squares(spark, data_dir):
    houses = run_sql(data_dir, SCAN_TRAINING_CSV).to_pandas()
    features = houses.drop(columns=["path", "price", "furnishingstatus"]).assign(
        intercept=1,
        **{
            status: houses.furnishingstatus == status
            for status in ("furnished", "semi-furnished")
        },
    )
    weights, (squared_error,), *_ = np.linalg.lstsq(
        features.astype(float), houses.price
    )
    baseline_df = deliveries.house_price_baseline(spark, data_dir)
    assert dict(collect_tuples(baseline_df, "term", "weight")) == pytest.approx(
        dict(zip(features.columns, weights, strict=True))
    )
    assert baseline_df.first()[2:] == pytest.approx(
        (len(houses), 1 - squared_error / len(houses) / houses.price.var(ddof=0))
    )


def test_shapefiles_round_trip_and_invalid_sets_are_rejected(spark, tmp_path, out):
    rings = [[(0, 0), (0, 4), (4, 0), (0, 0)], [(1, 1), (2, 1), (1, 2)]]
    school = {
        "shp": shp((687000, 7466000)),
        "dbf": dbf(["denominaca"], ["São"], encoding="cp1252"),
        "prj": UTM_PRJ,
        "cpg": b"1252",
    }
    invalid_overrides = {
        "no-prj": {"prj": None},
        "no-dbf": {"dbf": None},
        "cut-shp": {"shp": school["shp"][:-4]},
        "cut-dbf": {"dbf": school["dbf"][:-4]},
        "cut-prj": {"prj": UTM_PRJ[:-3]},
        "other-zone": {"prj": UTM_PRJ.replace(b"23S", b"24S")},
        "unequal": {"shp": shp((1, 2), (3, 4))},
        "wrong-encoding": {"cpg": None},
    }
    shapefiles = {
        f"layers/{name}/escolas": school | override
        for name, override in invalid_overrides.items()
    }
    rejected_sources = sorted(shapefiles)
    shapefiles["layers/v1.0/escolas"] = school
    shapefiles["layers/v1.0/favelas"] = {
        "shp": shp(rings, None),
        "dbf": dbf(["nome", "data_cadas"], ["Morro Açu", "2012"], ["", "1999"]),
        "prj": WGS84_PRJ,
    }
    files = {
        f"{source}.{extension}": content
        for source, parts in shapefiles.items()
        for extension, content in parts.items()
        if content
    }
    features_df = deliveries.ingest_geo_layers(
        spark, write_inputs(tmp_path, landing_files=make_file_rows(files)), out
    )
    assert collect_tuples(features_df.drop("source")) == [
        (
            1,
            "escolas",
            31983,
            "point",
            0,
            1,
            pytest.approx(-43.17679, abs=1e-7),
            pytest.approx(-22.9035407, abs=1e-7),
            "São",
        ),
        (1, "favelas", 4326, "polygon", 2, 7, 0.0, 0.0, "Morro Açu"),
        (2, "favelas", 4326, "none", 0, 0, None, None, None),
    ]
    stored_row = (
        spark.read.parquet(f"{out}/features.parquet/layer=favelas")
        .where("record_no = 1")
        .first()
    )
    assert (stored_row.geometry, stored_row.attributes) == (
        rings,
        {"nome": "Morro Açu"},
    )
    assert [
        source
        for source, reason in collect_tuples(
            spark.read.parquet(f"{out}/rejected_sets.parquet")
        )
        if reason
    ] == rejected_sources


def test_landing_directory_and_landing_table_yield_same_rows(spark, data_dir, tmp_path):
    input_dir = tmp_path / "with space"
    for path, content in collect_tuples(
        read_table(spark, data_dir, "landing_files"), "path", "content"
    ):
        file = Path(input_dir, "landing_files", path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    job_names = (
        "scan_json_records",
        "load_json_listings",
        "scan_training_csv",
        "ingest_geo_layers",
    )
    for job in (getattr(deliveries, name) for name in job_names):
        assert collect_tuples(job(spark, str(input_dir))) == collect_tuples(
            job(spark, data_dir)
        )
    assert "FileScan csv" in physical_plan(
        deliveries.scan_training_csv(spark, str(input_dir))
    )


def test_directory_scan_flags_empty_dumps_and_infinite_numbers_as_invalid(
    spark, tmp_path
):
    invalid_dumps = [
        "",
        *(f'[{{"a": {token}}}]' for token in ("Infinity", "-Infinity", "+INF", "-INF")),
    ]
    dumps_dir = tmp_path / "landing_files" / "dumps" / "venda"
    dumps_dir.mkdir(parents=True)
    for number, text in enumerate(
        [*invalid_dumps, r'[{"Infinity": "\" INF", "b": NaN}]']
    ):
        (dumps_dir / f"{number} + 5%.json").write_text(text)
    expected = [
        (f"dumps/venda/{number} + 5%.json", number == len(invalid_dumps))
        for number in range(len(invalid_dumps) + 1)
    ]
    assert (
        collect_tuples(
            deliveries.scan_json_records(spark, str(tmp_path)), "path", "valid"
        )
        == expected
    )
