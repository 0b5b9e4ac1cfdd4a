"""Tests that streaming jobs match batch output when micro-batches are split, duplicated or interrupted."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from morada.operators import joins
from morada.plans import crawl as crawl_jobs
from morada.plans import streams
from morada.sources.tables import read_table
from morada.streaming import crawl, freshness, listings
from morada.streaming.inputs import REPLAY_BATCHES, stream_new_files
from tests import pages
from tests.support import make_arrow_table, at, physical_plan, table, collect_tuples


@pytest.fixture
def run_with_crashes(spark, tmp_path):
    """Restart a job for each batch, deleting the previous commit so Spark replays that batch as if after a crash."""

    def run(table_name, start_job, *batches):
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            for commit_file in (job_dir / "checkpoint" / "commits").glob(
                f"*{batch_id - 1}*"
            ):
                commit_file.unlink()
            pq.write_table(
                make_arrow_table(table_name, rows), input_dir / f"{batch_id}.parquet"
            )
            result_df = start_job(
                stream_new_files(spark, str(input_dir), table_name), str(job_dir)
            ).result()
        return result_df

    return run


def test_ingest_deduplicates_fetches(run_with_crashes):
    page = {"fetch_id": 1, "content": pages.price("R$ 1")}
    failure = {"fetch_id": 2, "erro": ""}
    result_df = run_with_crashes(
        "detail_pages",
        crawl.ingest_detail_pages,
        [page, page, failure],
        [page, failure, {}],
        [failure],
    )
    assert collect_tuples(
        result_df.selectExpr("fetch_id", "content['preco']", "erro")
    ) == [
        (1, "R$ 1", None),
        (2, None, ""),
        (3, None, "no content"),
    ]


def test_ingest_keeps_one_state_row_per_fetch_id_range(spark, tmp_path, out):
    fetch_ids = [-(2**63), *range(-5000, 45_000), 2**63 - 1]
    for file_name, batch_fetch_ids in (
        ("first", fetch_ids[::2]),
        ("second", fetch_ids + fetch_ids[:9000]),
    ):
        rows = [
            {"fetch_id": fetch_id, "fetched_at": at(1e-9)}
            for fetch_id in batch_fetch_ids
        ]
        pq.write_table(
            make_arrow_table("detail_pages", rows), tmp_path / f"{file_name}.parquet"
        )
        job = crawl.ingest_detail_pages(
            stream_new_files(spark, f"{tmp_path}/*.parquet", "detail_pages"), out
        )
        result_df = job.result()
    assert collect_tuples(result_df, "fetch_id", "fetched_at") == [
        (fetch_id, at(1e-9)) for fetch_id in fetch_ids
    ]
    assert job.query.lastProgress.stateOperators[0].numRowsTotal == 9


def test_late_arriving_page_updates_queue(run_with_crashes):
    first = {
        "fetch_id": 1,
        "content": pages.result_page(pages.card("/a", "new"), pages.card("/b")),
    }
    late = {
        "fetch_id": 2,
        "pagina": 7,
        "fetched_at": at(-500),
        "content": pages.result_page(pages.card("/a", "old")),
    }
    queue = run_with_crashes(
        "result_pages", crawl.queue_new_adverts, [first], [late], [first]
    )
    assert collect_tuples(queue) == [
        ("/a", "old", at(-500), 1, 7),
        ("/b", "1", at(0), 1, 1),
    ]


def test_health_counts_late_and_duplicate_fetches_once(run_with_crashes):
    succeeded = {"fetch_id": 1, "content": "ok"}
    failed = {"fetch_id": 2, "erro": "", "fetched_at": at(1)}
    late = {"fetch_id": 3, "fetched_at": at(-24 * 30)}
    health = run_with_crashes(
        "detail_pages",
        crawl.watch_fetches,
        [succeeded, succeeded],
        [failed, succeeded],
        [late, failed],
    )
    assert collect_tuples(health.drop("transacao")) == [
        (date(2024, 8, 2), 1, 0, 1, 0.0, at(-720)),
        (date(2024, 9, 1), 2, 1, 0, 0.5, at(1)),
    ]


def test_counting_streams_keep_one_state_row_per_id_range(spark, tmp_path, out):
    gazetteer = table(spark, "gazetteer", [])
    ids = range(-100, 20_000)
    for batch_id, batch_keys in enumerate([ids[::2], [*ids, *[7] * 10_000]]):
        fetches = [{"fetch_id": n, "erro": None if n % 4 else ""} for n in batch_keys]
        scrapes = [
            {"record_id": n, "url": f"/{n % 3 and n}", "scraped_at": at(-n)}
            for n in batch_keys
        ]
        pq.write_table(
            make_arrow_table("detail_pages", fetches), tmp_path / f"{batch_id}.pages"
        )
        pq.write_table(
            make_arrow_table("detail_records", scrapes),
            tmp_path / f"{batch_id}.records",
        )
        health_job = crawl.watch_fetches(
            stream_new_files(spark, f"{tmp_path}/*.pages", "detail_pages"), f"{out}/a"
        )
        records = stream_new_files(spark, f"{tmp_path}/*.records", "detail_records")
        for job in (
            health_job,
            listings.maintain_latest_listings(records, gazetteer, f"{out}/b"),
        ):
            job.result()
            assert [
                state.numRowsTotal for state in job.query.lastProgress.stateOperators
            ] == [4]
    health = crawl.get_health_table(spark, f"{out}/a").read()
    assert collect_tuples(
        health, "fetches", "failed", "empty_pages", "failure_rate"
    ) == [(20_100, 5025, 15_075, 0.25)]
    latest_df = listings.get_listings_table(spark, f"{out}/b").read()
    assert collect_tuples(latest_df, "record_id", "scrapes") == sorted(
        [(-99, 6700), *((n, 1) for n in ids if n % 3)]
    )


def test_older_record_is_counted_but_does_not_overwrite_latest(spark, run_with_crashes):
    gazetteer = table(
        spark, "gazetteer", [{"endereco": "Rua A", "longitude": 1.0, "latitude": 2.0}]
    )
    new = {"record_id": 1, "url_imovel": "/a", "content": {"endereco": "RUA A"}}
    old = {
        "record_id": 2,
        "url_imovel": "/a",
        "content": {"preco": "9"},
        "scraped_at": at(-1),
    }
    result_df = run_with_crashes(
        "detail_records",
        lambda records, job_dir: listings.maintain_latest_listings(
            records, gazetteer, job_dir
        ),
        [new],
        [old, new, {}],
    )
    assert collect_tuples(result_df, "record_id", "preco", "longitude", "scrapes") == [
        (1, None, 1.0, 2)
    ]


def test_replayed_batch_quarantines_each_record_once(spark, run_with_crashes, tmp_path):
    gazetteer = table(spark, "gazetteer", [])
    first, second = (
        {"record_id": n, "url_imovel": None, "url": None, "content": {"preco": str(n)}}
        for n in (1, 2)
    )
    result_df = run_with_crashes(
        "detail_records",
        lambda records, job_dir: listings.maintain_latest_listings(
            records, gazetteer, job_dir
        ),
        [first],
        [second, {"record_id": 3, "url": "/a"}],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/job/unlinked/*").selectExpr(
        "record_id", "content['preco']"
    )
    assert collect_tuples(quarantined_df) == [(1, "1"), (2, "2")] and collect_tuples(
        result_df, "record_id"
    ) == [(3,)]


def test_micro_batch_is_read_and_aggregated_once(spark, tmp_path, out, monkeypatch):
    sampled_plans = []
    original_fn = joins._salts_of_hot_keys

    def capture_plan(facts, *args):
        sampled_plans.append(physical_plan(facts))
        return original_fn(facts, *args)

    monkeypatch.setattr(joins, "_salts_of_hot_keys", capture_plan)
    pq.write_table(
        make_arrow_table("detail_records", [{"url": "/a"}, {"url": "/a"}, {}]),
        tmp_path / "0.records",
    )
    records = stream_new_files(spark, f"{tmp_path}/*.records", "detail_records")
    job = listings.maintain_latest_listings(records, table(spark, "gazetteer", []), out)
    assert collect_tuples(job.result(), "record_id", "scrapes") == [(2, 2)]
    assert sum(progress.numInputRows for progress in job.query.recentProgress) == 3
    assert sampled_plans and not any("max_by" in plan for plan in sampled_plans)


def test_records_without_url_are_quarantined_unchanged_and_bypass_deduplication(
    spark, run_with_crashes, tmp_path
):
    gazetteer = table(spark, "gazetteer", [])
    # These payloads are synthetic.
    edge_case = {
        "record_id": 1,
        "scraped_at": at(1e-9),
        "bairro": "",
        "content": {"A": None, "a": '"\n\0é😀'},
        "conteudo": {},
    }
    first = [edge_case, edge_case, {"record_id": None}, {"record_id": -(2**63)}]
    second = [{"record_id": 2}]
    result_df = run_with_crashes(
        "detail_records",
        lambda records, job_dir: listings.maintain_latest_listings(
            records, gazetteer, job_dir
        ),
        [*first, {"record_id": 2, "url": "/b"}],
        [*second, {"record_id": 1, "url": ""}, {"record_id": 2, "url": "/b"}],
    )
    assert collect_tuples(result_df, "record_id", "url", "scrapes") == [
        (1, "", 1),
        (2, "/b", 1),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/job/unlinked/*").drop("_batch")
    assert collect_tuples(quarantined_df) == collect_tuples(
        table(spark, "detail_records", first + second)
    )


def test_banner_uses_latest_timestamp_regardless_of_arrival_order(run_with_crashes):
    newer, older = (
        {"fonte": "a", "linha": f"2024-11-0{day} 14:03:09.9-03:00"} for day in (5, 4)
    )
    banners = run_with_crashes(
        "refresh_log", freshness.follow_refresh_log, [newer], [older, {"fonte": "b"}]
    )
    assert collect_tuples(banners, "fonte", "banner") == [
        ("a", "Última atualização: 05 de novembro de 2024, 14:03:09"),
        ("b", "Não atualizado ainda"),
    ]


def test_polling_job_processes_new_files(spark, tmp_path, out):
    job = freshness.follow_refresh_log(
        stream_new_files(spark, f"{tmp_path}/*.parquet", "refresh_log"),
        out,
        interval="1 second",
    )
    try:
        for file_number in (1, 2):
            pq.write_table(
                make_arrow_table("refresh_log", [{"fonte": str(file_number)}]),
                tmp_path / "delivering",
            )
            (tmp_path / "delivering").rename(tmp_path / f"{file_number}.parquet")
            job.query.processAllAvailable()
            assert job.read().count() == file_number
    finally:
        job.query.stop()


def test_incremental_ingest_matches_batch_extraction_and_is_idempotent(
    spark, data_dir, out
):
    ingested = collect_tuples(streams.incremental_ingest(spark, data_dir, out))
    field_counts = (
        crawl_jobs.extract_details(spark, data_dir).groupBy("fetch_id").count()
    )
    assert [
        (row[0], row[3]) for row in ingested if row[2] == "result"
    ] == collect_tuples(field_counts)
    assert [row[:2] for row in ingested] == sorted(
        set(
            collect_tuples(
                read_table(spark, data_dir, "detail_pages"), "fetch_id", "url_imovel"
            )
        )
    )

    files = sorted(Path(out, "details").rglob("*.parquet"))
    assert len({file.parent for file in files}) == REPLAY_BATCHES
    assert collect_tuples(streams.incremental_ingest(spark, data_dir, out)) == ingested
    assert sorted(Path(out, "details").rglob("*.parquet")) == files


def test_replayed_queue_keeps_first_occurrence_of_each_url(spark, data_dir):
    fetches = read_table(spark, data_dir, "result_pages").select(
        "fetch_id", "fetched_at", "search_id"
    )
    cards = (
        crawl_jobs.extract_cards(spark, data_dir)
        .where("url_imovel IS NOT NULL")
        .join(fetches, "fetch_id")
    )
    occurrences = collect_tuples(
        cards,
        "fetched_at",
        "fetch_id",
        "anuncio_pagina",
        "url_imovel",
        "id_imovel",
        "search_id",
        "pagina",
    )
    first_by_url = {
        url: (url, advert_id, fetched_at, search_id, page)
        for fetched_at, _, _, url, advert_id, search_id, page in reversed(occurrences)
    }
    assert collect_tuples(streams.stream_new_listing_urls(spark, data_dir)) == sorted(
        first_by_url.values()
    )


def test_records_without_url_are_quarantined(spark, data_dir, out):
    streams.stream_latest_listings(spark, data_dir, out)
    missing_url_df = read_table(spark, data_dir, "detail_records").where(
        "coalesce(url_imovel, url) IS NULL"
    )
    assert collect_tuples(
        spark.read.parquet(f"{out}/unlinked/*"), "record_id"
    ) == collect_tuples(missing_url_df, "record_id")


def test_scores_each_record_once_across_restarts(spark, tiny_dir, run_with_crashes):
    networks = read_table(spark, tiny_dir, "saved_networks")
    first, second = (
        {"record_id": n, "url_imovel": "/a", "content": {"floorSize": "50"}}
        for n in (1, 2)
    )
    scores = run_with_crashes(
        "detail_records",
        lambda records, job_dir: listings.score_new_listings(
            records, networks, job_dir
        ),
        [first],
        [second],
    )
    assert collect_tuples(scores, "record_id") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("job", "name", "row"),
    [
        (streams.incremental_ingest, "detail_pages", lambda n: {"fetch_id": n}),
        (
            streams.stream_crawl_health,
            "detail_pages",
            lambda n: {"fetch_id": n, "transacao": str(n)},
        ),
        (
            streams.stream_new_listing_urls,
            "result_pages",
            lambda n: {"content": pages.result_page(pages.card(f"/{n}"))},
        ),
        (
            streams.stream_latest_listings,
            "detail_records",
            lambda n: {"record_id": n, "url": f"/{n}"},
        ),
        (
            streams.stream_score_listings,
            "detail_records",
            lambda n: {"record_id": n, "content": {"floorSize": "50"}},
        ),
        (streams.data_freshness, "refresh_log", lambda n: {"fonte": str(n)}),
    ],
)
def test_rerun_processes_new_and_overwritten_files(
    spark, tiny_dir, tmp_path, out, job, name, row
):
    for static_table in ("gazetteer", "saved_networks"):
        pq.write_table(
            pq.read_table(f"{tiny_dir}/{static_table}.parquet"),
            tmp_path / f"{static_table}.parquet",
        )
    (table_dir := tmp_path / f"{name}.parquet").mkdir()
    (table_dir / "day=0").mkdir()
    pq.write_table(
        make_arrow_table(name, [row(0)]), table_dir / "day=0" / "a file.parquet"
    )
    assert job(spark, str(tmp_path), out).count() == 1

    first_run_files = list(Path(out).rglob("*-changes/part-*"))
    (table_dir / "day=1").mkdir()
    for day, ids in enumerate([(0, 1), (2,)]):
        pq.write_table(
            make_arrow_table(name, map(row, ids)),
            table_dir / f"day={day}" / "a file.parquet",
        )
    resumed_rows = collect_tuples(job(spark, str(tmp_path), out))
    assert len(resumed_rows) == 3 and resumed_rows == collect_tuples(
        job(spark, str(tmp_path))
    )
    assert first_run_files and all(file.exists() for file in first_run_files)
