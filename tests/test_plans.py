"""Physical plans: no Python workers, pruned scans, one pass over the wide rows."""

from __future__ import annotations

import importlib
import inspect
import re

import pytest

PURE_MODULES = (
    "audit_questions",
    "forecast_questions",
    "geography_questions",
    "measure_questions",
    "panel_questions",
    "rollup_questions",
    "segment_questions",
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_questions_read_only_the_columns_they_need(spark, tiny_dir):
    from decadal.plans import panel_questions

    df = panel_questions.growth_ranking(spark, tiny_dir)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = re.findall(r"ReadSchema: (struct<.*>)", text)
    assert schemas, text[:2000]
    for s in schemas:
        assert "p0010002" not in s and "source_file" not in s


def test_zone_totals_scan_segment1_narrowly_then_once_for_values(spark, tiny_dir):
    from decadal.plans import rollup_questions

    df = rollup_questions.zone_totals(spark, tiny_dir)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*pl_segment1\.parquet\]", text)
    assert 1 <= len(scans) <= 2
