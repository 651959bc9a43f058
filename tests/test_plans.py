"""Physical-plan checks: pruning at the scan, broadcast lookups, no Python in the ETL path."""

import io
from contextlib import redirect_stdout

from estatelake.plans import layers


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def test_location_summary_plan(spark, small_dir):
    plan = _plan(layers.raw_to_location_summary(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "title" in line]
    assert scan and all("row_id" not in line and "file_name" not in line for line in scan)
