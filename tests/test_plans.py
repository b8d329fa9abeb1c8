"""Plan shape: built-in expressions only, scans pruned, no single-task shuffles."""

from __future__ import annotations

import pytest

from tidemark.plans import approximate, profiling, quality, reports
from tidemark.plans.inputs import SalesInputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = {
    "fact_cells": lambda spark, d: SalesInputs(spark, d).fact_cells(),
    "daily_counts": profiling.daily_counts,
    "late_arrival_profile": profiling.late_arrival_profile,
    "dup_all_fields": quality.dup_all_fields,
    "product_brand_conflicts": quality.product_brand_conflicts,
    "cross_run_copies": quality.cross_run_copies,
    "sales_star_report": reports.sales_star_report,
    "top_products_by_revenue": reports.top_products_by_revenue,
    "rolling_24h_product_sales": reports.rolling_24h_product_sales,
    "approx_daily_cardinality": approximate.approx_daily_cardinality,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def nodes(plan):
    """Every node of a physical plan, adaptive wrappers included."""
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            stack.append(node.inputPlan())
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))


def single_task_steps(df) -> list[str]:
    """Shuffles into one partition not fed by a partial aggregate, and windows without a key."""
    bad = []
    for node in nodes(df._jdf.queryExecution().executedPlan()):
        name = node.getClass().getSimpleName()
        text = node.simpleStringWithNodeId() if hasattr(node, "simpleStringWithNodeId") else node.toString()
        if name == "ShuffleExchangeExec" and "SinglePartition" in node.outputPartitioning().toString():
            child = node.child()
            if "partial_" not in child.toString().split("\n")[0]:
                bad.append(text)
        if name == "WindowExec" and node.partitionSpec().isEmpty():
            bad.append(text)
    return bad


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_and_no_single_task_step(spark, small_tables, name):
    df = QUERIES[name](spark, small_tables)
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES), name
    assert single_task_steps(df) == [], name


def test_mark_filter_reaches_the_scan(spark, small_tables):
    from tidemark.plans.load import parse_for_load
    from tidemark.sources.documents import after_mark

    inputs = SalesInputs(spark, small_tables)
    mark = inputs.mark()
    text = plan_text(parse_for_load(after_mark(inputs.order_docs, mark)))
    assert f"GreaterThan(_id,{mark})" in text


def test_top_products_limits_groups_before_the_shuffle(spark, small_tables):
    text = plan_text(reports.top_products_by_revenue(spark, small_tables))
    assert "WindowGroupLimit" in text
