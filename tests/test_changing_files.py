"""Tests for streaming files that are appended to, replaced or truncated. All log lines are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StringType, StructType

from morada.plans import streams
from morada.streaming import changing_files, freshness, inputs
from morada.streaming.changing_files import ChangingFiles
from tests.support import make_arrow_table, at, collect_tuples


class StreamReaderDriver:
    """Call the stream reader as Spark does and track the offset that Spark would have checkpointed."""

    def __init__(
        self,
        base_dir: Path,
        columns: tuple[str, ...] = ("file", "line"),
        **options: str,
    ) -> None:
        self.root = base_dir / "files"
        self.offset = {"entries": 0}
        self.root.mkdir()
        self.options = {
            "root": str(self.root),
            "ledger": str(base_dir / "ledger"),
            "format": "lines",
            "pattern": "*",
        }
        self.options |= {"batches": "1", "tasks": "5", "once": "false", **options}
        self.schema = StructType()
        for name in columns:
            self.schema.add(name, StringType())
        self.restart()

    def restart(self) -> None:
        self.reader = ChangingFiles(self.options).streamReader(self.schema)

    def read(self, end: dict) -> list[tuple]:
        partitions, self.offset = self.reader.partitions(self.offset, end), end
        return [
            tuple(row.values())
            for partition in partitions
            for batch in self.reader.read(partition)
            for row in batch.to_pylist()
        ]

    def poll(self) -> list[tuple]:
        return self.read(self.reader.latestOffset())


@pytest.fixture
def small_ranges(monkeypatch):
    limits = {
        "MIN_TASK_BYTES": 7,
        "CHUNK_BYTES": 5,
        "FINGERPRINT_BYTES": 6,
        "ENTRIES_PER_SNAPSHOT": 4,
    }
    for name, value in limits.items():
        monkeypatch.setattr(changing_files, name, value)


def append(file: Path, text: str | bytes) -> None:
    file.parent.mkdir(parents=True, exist_ok=True)
    with file.open("ab") as log:
        log.write(text.encode() if isinstance(text, str) else text)


def line(hours: float) -> str:
    return f"{at(hours):%Y-%m-%d %H:%M:%S.%f}Z\n"


def test_reads_each_line_exactly_once_across_random_writes_polls_and_restarts(
    tmp_path, small_ranges
):
    driver = StreamReaderDriver(tmp_path, batches="2")
    rng = random.Random(0)
    seen = []
    lines = [
        (name, "".join(rng.choices("aé🦜 \r", k=rng.randrange(30))))
        for name in ("a", "b/a")
        for _ in range(150)
    ]
    unwritten = {
        name: "".join(
            f"{text}\n" for file_name, text in lines if file_name == name
        ).encode()
        for name, _ in lines
    }
    while any(unwritten.values()) or len(seen) < len(lines):
        name, size = rng.choice(list(unwritten)), rng.randrange(90)
        append(driver.root / name, unwritten[name][:size])
        unwritten[name] = unwritten[name][size:]
        end_offset = driver.reader.latestOffset()
        if rng.random() < 0.3:
            driver.restart()
        if rng.random() < 0.8:
            seen += driver.read(end_offset)
    assert sorted(seen + driver.poll(), key=lambda row: row[0]) == lines


def test_replaced_and_truncated_files_are_read_from_the_start(tmp_path):
    driver = StreamReaderDriver(tmp_path, pattern="*.log")
    for ignored_path in ("notes.txt", ".a.log", "_staging/a.log"):
        append(driver.root / ignored_path, "hidden\n")
    versions = {
        "1\n2\n": "12",
        "1\n2\n3\n4": "3",
        "1\n": "1",
        "5\n": "5",
        "6\n7\n": "67",
        "": "",
        "6\n7\n8\n": "678",
    }
    for content, expected in versions.items():
        (driver.root / "a.log").write_text(content)
        driver.restart()
        assert driver.poll() == [("a.log", text) for text in expected]


def test_file_replaced_before_read_is_not_read_with_stale_offsets(tmp_path):
    driver = StreamReaderDriver(tmp_path)
    append(driver.root / "a", "old\n")
    end_offset = driver.reader.latestOffset()
    (driver.root / "a").write_text("new\nnewer\n")
    assert (driver.read(end_offset), driver.poll()) == (
        [],
        [("a", "new"), ("a", "newer")],
    )


def test_files_are_opened_lazily_per_batch(tmp_path):
    driver = StreamReaderDriver(tmp_path, batches="10", once="true")
    for number in range(500):
        append(driver.root / str(number), "line\n")
    assert (
        len(driver.poll()) == 50
        and len(driver.reader.positions) <= 50 + changing_files.FILES_AT_ONCE
    )
    append(driver.root / "later", "line\n")
    assert [len(driver.poll()) for _ in range(10)] == [50] * 9 + [0]


def test_partially_written_ledger_entry_is_rewritten(tmp_path):
    driver = StreamReaderDriver(tmp_path)
    append(driver.root / "a", "1\n")
    driver.poll()
    append(driver.root / "a", "2\n")
    (tmp_path / "ledger" / "1").write_text('{"ranges": [[')
    driver.restart()
    assert (driver.poll(), driver.offset) == ([("a", "2")], {"entries": 2})


def test_parquet_rows_are_read_once_and_partition_values_fill_missing_columns(
    tmp_path, small_ranges, monkeypatch
):
    monkeypatch.setattr(changing_files, "ROWS_AT_ONCE", 7)
    driver = StreamReaderDriver(
        tmp_path, ("fonte", "linha"), format="parquet", batches="4"
    )
    texts = list(map(str, range(500)))
    for partition_dir in ("fonte=a%2Fb", "day=1"):
        (driver.root / partition_dir).mkdir()
        pq.write_table(
            pa.table({"Linha": texts, "other": texts}),
            driver.root / partition_dir / "part",
            row_group_size=33,
        )
    batches = [driver.poll() for _ in range(5)]
    assert all(200 < len(batch) < 300 for batch in batches[:4]) and not batches[4]
    expected = [(source, text) for source in ("a/b", None) for text in texts]
    assert sorted((row for batch in batches for row in batch), key=str) == sorted(
        expected, key=str
    )


def test_wide_rows_are_read_in_size_limited_batches(tmp_path):
    driver = StreamReaderDriver(tmp_path, ("linha",), format="parquet")
    texts = [str(n).ljust(20_000) for n in range(600)]
    pq.write_table(pa.table({"linha": texts}), driver.root / "part", compression="zstd")
    partitions = driver.reader.partitions(driver.offset, driver.reader.latestOffset())
    batches = [
        batch for partition in partitions for batch in driver.reader.read(partition)
    ]
    assert pa.Table.from_batches(batches)["linha"].to_pylist() == texts
    assert max(batch.nbytes for batch in batches) <= changing_files.CHUNK_BYTES


@pytest.mark.parametrize("only_spark_opens_it", [False, True])
def test_reads_partitions_with_identical_file_names(
    spark, tmp_path, out, monkeypatch, only_spark_opens_it
):
    monkeypatch.setattr(inputs, "can_open", lambda path: not only_spark_opens_it)
    for day in range(2):
        (partition_dir := tmp_path / "refresh_log.parquet" / f"day={day}").mkdir(
            parents=True
        )
        pq.write_table(
            make_arrow_table("refresh_log", [{"fonte": str(day)}]),
            partition_dir / "part-0.parquet",
        )
        assert streams.data_freshness(spark, str(tmp_path), out).count() == day + 1


def test_overwritten_table_updates_freshness_banner(spark, tmp_path, out):
    for hours, sources in ((0, "a"), (5, "ab")):
        rows = [{"fonte": source, "linha": line(hours)} for source in sources]
        pq.write_table(
            make_arrow_table("refresh_log", rows), tmp_path / "refresh_log.parquet"
        )
        banners_df = streams.data_freshness(spark, str(tmp_path), out)
        assert collect_tuples(banners_df, "fonte", "updated_at") == [
            (source, at(hours)) for source in sources
        ]


def test_polling_job_reads_only_complete_lines(spark, tmp_path, out):
    append(tmp_path / "logs" / "rent.log", line(0) + line(1)[:-1])
    job = freshness.follow_refresh_log(
        inputs.tail_logs(spark, f"{tmp_path}/logs", out, keep_polling=True), out
    )
    job.query.processAllAvailable()
    before = collect_tuples(job.read(), "fonte", "updated_at")
    append(tmp_path / "logs" / "rent.log", "\n")
    job.query.processAllAvailable()
    assert (before, collect_tuples(job.result(), "fonte", "updated_at")) == (
        [("rent", at(0))],
        [("rent", at(1))],
    )


def test_history_handles_late_data_crash_recovery_and_log_replacement(
    spark, tmp_path, out
):
    def collect_history() -> list[tuple]:
        return collect_tuples(
            streams.stream_refresh_history(spark, str(tmp_path), out).drop("fonte")
        )

    log = tmp_path / "refresh_log" / "rent.log"
    append(log, line(0) + line(10) + "no time\n" + line(12) + "2024-09-01 09:00:00.0-0")
    assert collect_history() == [
        (at(0), 1, None),
        (at(10), 1, 36_000),
        (at(12), 1, 7200),
    ]

    for commit_file in Path(out, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    append(log, "300\n" + line(9))
    assert collect_history() == [
        (at(0), 2, None),
        (at(9), 1, 32_400),
        (at(10), 1, 3600),
        (at(12), 1, 7200),
    ]
    assert spark.read.parquet(f"{out}/history/*1-changes").count() == 3

    log.write_text(line(13))
    assert collect_history()[3:] == [(at(12), 1, 7200), (at(13), 1, 3600)]
