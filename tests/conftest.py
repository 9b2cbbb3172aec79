from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([sys.path[1], os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    from mailyield.session import build_session

    session = build_session(
        "local[*]",
        "mailyield-tests",
        {"mailyield.asOf": "2026-07-01 09:00:00", "spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture
def tables_dir(spark, tmp_path):
    """Point the report table sink at a fresh folder for one test."""
    from mailyield.sources.sinks import TABLES_DIR_CONF

    spark.conf.set(TABLES_DIR_CONF, str(tmp_path / "tables"))
    yield str(tmp_path / "tables")
    spark.conf.unset(TABLES_DIR_CONF)
