"""Tests for splitting a large dump or shapefile across tasks. All files are synthetic; many are deliberately corrupt."""

import json
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from morada.plans import deliveries
from morada.sources import json_blocks, json_dumps, shapefile_layout, shapefiles
from morada.sources.landing import read_landing_files
from tests.support import collect_tuples, write_inputs
from tests.test_deliveries import WGS84_PRJ, make_file_rows, dbf, shp


def write_landing_files(root: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (file := root / "landing_files" / path).parent.mkdir(
            parents=True, exist_ok=True
        )
        file.write_bytes(content)
    return str(root)


def shx(shp_bytes: bytes) -> bytes:
    entries, offset = b"", 100
    while offset < len(shp_bytes):
        (word_count,) = struct.unpack_from(">i", shp_bytes, offset + 4)
        entries = entries + struct.pack(">2i", offset // 2, word_count)
        offset = offset + 8 + 2 * word_count
    return shp_bytes[:100] + entries


def expected_urls(dump: bytes) -> list | None:
    try:
        records = json.loads(dump.decode())
    except ValueError:
        return None
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return (
        [
            url if isinstance(url := record.get("url"), str) else None
            for record in records
        ]
        if is_valid
        else None
    )


@settings(database=None, max_examples=300)
@given(st.text('"\\,[]{}a', min_size=1), st.integers(0, 3))
def test_block_state_transition_matches_bytewise_scan(block, state):
    (in_string, escaped), depth, commas = divmod(state, 2), 0, []
    for offset, character in enumerate(block):
        in_string ^= character == '"' and not escaped
        escaped = character == "\\" and not escaped
        depth += 0 if in_string else (character in "[{") - (character in "]}")
        commas += [(depth, offset)] * (character == "," and not in_string)
    outermost_comma = min(commas, default=(None, None))
    assert json_blocks.effects(block.encode())[state] == (
        2 * in_string + escaped,
        depth,
        *outermost_comma,
    )


def test_block_parsing_matches_stdlib_json(spark, tmp_path):
    records = [
        {"url": url, "content": {"k": [1, {}]}}
        for url in ('a"},{', "\\", "é🦜,", '\\"]', "")
    ]
    original = json.dumps(records, ensure_ascii=False).encode()
    rng = random.Random(0)
    dumps = [
        original,
        b" " * 99 + original,
        original + b"," + original,
        original[:-1] + b",]",
        b'{"a":%s}' % original,
    ]
    dumps += [b"[" + b" " * 99 + suffix for suffix in (b"]", b",{}]", b"")]
    for offset in rng.choices(range(len(original)), k=500):
        dumps.append(
            original[:offset]
            + rng.choice(["", *'[]{},:"\\ ']).encode()
            + original[offset + rng.randrange(3) :]
        )
    files = {f"dumps/venda/{i:03}.json": dump for i, dump in enumerate(dumps)}
    input_dir = write_inputs(tmp_path, landing_files=make_file_rows(files))

    parsed_df = json_dumps.read_dumps(read_landing_files(spark, input_dir, "dumps", 23))
    expected = {path: expected_urls(dump) for path, dump in files.items()}
    assert collect_tuples(json_dumps.malformed_dumps(parsed_df), "path") == [
        (path,) for path in files if expected[path] is None
    ]
    expected_rows = [
        (path, record_no, url)
        for path, urls in expected.items()
        for record_no, url in enumerate(urls or ())
    ]
    assert (
        collect_tuples(
            json_dumps.explode_dump_records(parsed_df), "path", "record_no", "url"
        )
        == expected_rows
        and len(expected_rows) > 300
    )


def test_large_dump_in_directory_is_split_across_tasks(spark, tmp_path):
    records = [
        {"url": f"/{n % 7000}", "conteudo": {"preco": "1"} if n % 4 else None}
        for n in range(20_000)
    ]
    dump = json.dumps(records, indent=1).encode()
    input_dir = write_landing_files(
        tmp_path, {"dumps/venda/all.json": dump, "dumps/venda/none.json": b"[]"}
    )
    splits_df = json_dumps.read_dumps(
        read_landing_files(spark, input_dir, "dumps", 50_000)
    )
    assert splits_df.count() > 20 and splits_df.where("size(records) > 1000").isEmpty()
    assert collect_tuples(
        deliveries.scan_json_records(spark, input_dir, 50_000).drop("path", "transacao")
    ) == [
        (True, 0, 0, 0),
        (True, 20_000, 7000, 15_000),
    ]


@given(st.lists(st.integers(0, 9)), st.integers(1, 40))
@settings(database=None)
def test_record_headers_are_parsed_across_chunk_boundaries(word_counts, chunk_size):
    records = b"".join(
        struct.pack(">2i", 1, size) + b"\xff" * (2 * size) for size in word_counts
    )
    chunks = (
        records[start : start + chunk_size]
        for start in range(0, len(records), chunk_size)
    )
    assert list(shapefile_layout.iter_record_sizes(chunks)) == [
        8 + 2 * size for size in word_counts
    ]


def test_split_shapefiles_match_unsplit_and_are_rejected_atomically(
    spark, tmp_path, monkeypatch
):
    shapes = [
        None if n % 11 == 0 else [[(n, k) for k in range(3 + n % 40)]]
        for n in range(400)
    ]
    names = [[f"Morro {n}"] for n in range(400)]
    valid_set = {
        "shp": shp(*shapes),
        "shx": shx(shp(*shapes)),
        "dbf": dbf(["nome"], *names),
        "prj": WGS84_PRJ,
    }
    scan_cases = {
        "no-index": {"shx": None},
        "cut-index": {"shx": valid_set["shx"][:-8]},
        "index-with-a-gap": {
            "shx": valid_set["shx"][:900] + bytes(8) + valid_set["shx"][908:]
        },
        "bad-more-shapes": {"dbf": dbf(["nome"], *names[1:])},
        "bad-fewer-shapes": {"shp": shp(*shapes[2:])},
        "bad-no-shapes": {"shp": shp()},
    }
    other_cases = {
        "sound": {},
        "bad-cut-shapes": {"shp": valid_set["shp"][:-4]},
        "bad-cut-table": {"dbf": valid_set["dbf"][:-4]},
        "bad-last-name": {"dbf": valid_set["dbf"][:-1] + b"\xe9"},
    }
    file_sets = {
        f"layers/{name}/favelas": valid_set | overrides
        for name, overrides in (scan_cases | other_cases).items()
    }
    files = {
        f"{source}.{ext}": content
        for source, file_set in file_sets.items()
        for ext, content in file_set.items()
        if content
    }
    input_dir = write_landing_files(tmp_path, files)
    scanned_sources = []
    original_scan = shapefiles._walked_runs

    def scan_spy(rows, files):
        scanned_sources.extend(
            source.split("/")[1] for (source,) in collect_tuples(rows, "source")
        )
        return original_scan(rows, files)

    monkeypatch.setattr(shapefiles, "_walked_runs", scan_spy)
    unsplit_df = shapefiles.decode_shapefiles(
        read_landing_files(spark, input_dir, "layers")
    )
    split_df = shapefiles.decode_shapefiles(
        read_landing_files(spark, input_dir, "layers", 2000)
    )
    assert (
        scanned_sources == sorted(scan_cases)
        and split_df.where("size(records) > 30").isEmpty()
    )
    assert collect_tuples(shapefiles.rejected_sets(split_df)) == collect_tuples(
        shapefiles.rejected_sets(unsplit_df)
    )
    assert collect_tuples(shapefiles.rejected_sets(split_df), "source") == [
        (name,) for name in sorted(file_sets) if "bad" in name
    ]
    features = collect_tuples(shapefiles.explode_shapefile_features(split_df))
    assert (
        features == collect_tuples(shapefiles.explode_shapefile_features(unsplit_df))
        and len(features) == 4 * 400
    )


@pytest.mark.parametrize(
    "job", [deliveries.load_json_listings, deliveries.ingest_geo_layers]
)
def test_block_size_does_not_affect_archived_deliveries(spark, data_dir, job):
    assert collect_tuples(job(spark, data_dir, block_bytes=300)) == collect_tuples(
        job(spark, data_dir)
    )
