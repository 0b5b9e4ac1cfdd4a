"""Tests for Spark session helpers, the shared directory and the CLI."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

from morada import cli
from morada.models import vectors
from morada.session import (
    collect_at_most,
    get_fixed_partition_count,
    materialize,
    resolve_output_dir,
    get_shared_dir,
)
from tests.support import collect_tuples


def mock_session(master: str, conf_value: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = conf_value
    return session


def test_cluster_output_defaults_to_unique_path_under_shared_dir():
    session = mock_session("yarn", "hdfs:///shared/")
    assert resolve_output_dir(session, None).startswith("hdfs:///shared/morada-")
    assert resolve_output_dir(session, None) != resolve_output_dir(session, None)
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises(master):
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(mock_session(master, None))


def test_local_session_creates_its_own_shared_dir():
    assert Path(get_shared_dir(mock_session("local[2]", None))).is_dir()


@pytest.mark.parametrize(("master", "partitions"), [("yarn", 200), ("local[4]", 4)])
def test_partition_count_is_limited_to_cores_only_in_local_mode(master, partitions):
    session = mock_session(master, "200")
    session.sparkContext.defaultParallelism = 4
    assert get_fixed_partition_count(session) == partitions


def test_materialized_rows_are_not_recomputed(spark):
    materialized_df = materialize(
        spark.range(50).selectExpr("reflect('java.lang.Math', 'random') AS draw")
    )
    assert collect_tuples(materialized_df) == collect_tuples(
        materialized_df.repartition(3)
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "markets")) == 3
    with pytest.raises(ValueError, match="at most 3 markets"):
        collect_at_most(spark.range(4), 3, "markets")


def test_cli_passes_parameters_and_writes_result(
    spark, tiny_dir, out, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "overlay_layers",
            "--data",
            tiny_dir,
            "--out",
            out,
            "--set",
            'layers=["favelas"]',
        ]
    )
    assert collect_tuples(
        spark.read.parquet(f"{out}/result.parquet").select("layer").distinct()
    ) == [("favelas",)]
    assert Path(out, "overlay.parquet").is_dir() and out in capsys.readouterr().out
