"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import diff_rows, duckdb_rows
from mailyield import jobs
from mailyield.reference_sql import reference_sql

CASES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, data_root, tables_dir, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    cols, ref = duckdb_rows(data_dir, reference_sql()[name])
    assert df.columns == cols
    problem = diff_rows([tuple(r) for r in df.collect()], ref)
    assert not problem, problem
