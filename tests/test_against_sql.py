"""Parity tests comparing each job's output with its reference DuckDB query, where one exists."""

import pytest

from tests.support import STATEMENTS, assert_same_rows, run_sql


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_reference_sql(result_of, data_root, tables, name):
    input_dir = data_root / tables
    if tables == "odd" and not input_dir.exists():
        pytest.skip("there is no copy of the tables with extra nulls and repeats")
    assert_same_rows(
        result_of(name, str(input_dir)), run_sql(str(input_dir), STATEMENTS[name])
    )
