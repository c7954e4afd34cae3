import datetime as dt
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from boardtrend.session import get_session

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = get_session("local[4]", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


T0 = dt.datetime(2026, 9, 9, 1, 0)


@pytest.fixture
def folder(spark, tmp_path):
    """Write tables, each given as rows of some columns; the others are null."""
    from boardtrend.sources.tables import SCHEMAS

    def write(**tables):
        for name, rows in tables.items():
            schema = SCHEMAS[name]
            full = [tuple((dict.fromkeys(schema.names) | row).values()) for row in rows]
            spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


@pytest.fixture
def board(folder):
    """Write one source's (capture, minute, row, unit, quota, applicants, ratio) records and its profile."""

    def write(rows):
        profile = {"source_id": "s", "layout": "standard", "label_columns": ["college", "unit"], "time_zone": "UTC"}
        return folder(source_profiles=[profile], observation_history=[
            {"capture_id": c, "source_id": "s", "captured_at": T0 + dt.timedelta(minutes=m), "row_order": r,
             "college": "c", "unit": u, "quota": q, "applicants": a, "ratio": x} for c, m, r, u, q, a, x in rows])

    return write
