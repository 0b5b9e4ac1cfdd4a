"""The "last updated" banner and refresh history of each data source."""

from pyspark.sql import DataFrame, SparkSession

from morada.functions.dates import format_freshness_banner, parse_log_timestamp
from morada.functions.sql import with_columns, comma_separated, to_named_columns
from morada.operators.joins import join_summary
from morada.operators.sequences import OrderedGroups
from morada.sources.batch_table import BatchTable
from morada.streaming.sinks import RunningJob, upsert_stream, write_batches

_REFRESH_KEYS = ["fonte", "refreshed_at"]
_HISTORY_SCHEMA = (
    "fonte string, refreshed_at timestamp, lines bigint, gap_seconds double"
)


def banners(log: DataFrame) -> DataFrame:
    """Return each source's latest valid timestamp and its banner, from a batch or streaming DataFrame of log lines."""
    latest = log.groupBy("fonte").agg(
        *to_named_columns(updated_at=f"max({parse_log_timestamp('linha')})")
    )
    return with_columns(latest, banner=format_freshness_banner("updated_at"))


def follow_refresh_log(
    log: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Upsert each source's latest banner into the `banners` table."""
    return upsert_stream(banners(log), ["fonte"], folder, "banners", interval)


def maintain_refresh_history(
    log: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain the `history` table: each source's valid timestamps, with a `lines` count and the gap since the previous one.

    The table is the job's only state. Each batch writes only the rows it changes, and is committed exactly once.
    """
    refreshes = log.selectExpr(
        "fonte", f"{parse_log_timestamp('linha')} AS refreshed_at"
    ).dropna()

    def get_history_table(spark: SparkSession) -> BatchTable:
        return BatchTable(spark, f"{folder}/history", _HISTORY_SCHEMA, _REFRESH_KEYS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = get_history_table(batch_df.sparkSession)
        table.commit(compute_history_changes(table.read(), batch_df), batch_id)

    return RunningJob(
        write_batches(refreshes, write_batch, folder, interval),
        get_history_table(log.sparkSession).read,
    )


def compute_history_changes(history: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Return the history rows that new log lines insert or update. A late line also shortens the next row's gap.

    Of the rows preceding a source's earliest new timestamp, only the last one is re-sorted.
    """
    earliest_new = refreshes.groupBy("fonte").agg(
        *to_named_columns(since="min(refreshed_at)")
    )
    affected = join_summary(history, earliest_new, ["fonte"], ["refreshed_at"], "inner")
    latest_row_agg = to_named_columns(
        row=f"max(struct({comma_separated(history.columns)}))"
    )
    preceding = (
        affected.where("refreshed_at < since")
        .groupBy("fonte")
        .agg(*latest_row_agg)
        .select("row.*")
    )
    existing = preceding.union(
        affected.where("refreshed_at >= since").select(*history.columns)
    )

    merged = existing.unionByName(refreshes, allowMissingColumns=True).groupBy(
        *_REFRESH_KEYS
    )
    merged = merged.agg(
        *to_named_columns(
            lines="sum(coalesce(lines, 1))", stored="max(struct(lines, gap_seconds))"
        )
    )
    ordered = (
        OrderedGroups.of(merged, ["fonte"], ["refreshed_at"])
        .with_previous("refreshed_at", "previous")
        .rows()
    )
    gap_expr = "(unix_micros(refreshed_at) - unix_micros(previous)) / 1e6"
    with_gaps = with_columns(
        ordered, gap_seconds=f"coalesce({gap_expr}, stored.gap_seconds)"
    )
    return with_gaps.where("struct(lines, gap_seconds) != stored").select(
        *history.columns
    )
