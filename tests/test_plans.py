"""Plan shape: batch jobs stay JVM-side, prune columns, push filters and avoid Cartesian products."""

import pytest

from hostelry.plans import registry

BATCH = sorted(n for n, job in registry.JOBS.items() if job.__module__.endswith(("commerce", "guests", "reports",
                                                                                   "access", "attachments")))
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_batch_plan_has_no_python_and_no_cartesian_product(spark, sf_dir, name):
    if name in ("checkout_pricing",):
        pytest.skip("writes its output; covered through its parts")
    plan = plan_of(registry.JOBS[name](spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan, name


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = plan_of(registry.JOBS["cart_totals"](spark, sf_dir))
    scan = [line for line in plan.splitlines() if "guest_orders.parquet" in line][0]
    assert "ReadSchema: struct<id:string,channel:string,lines:" in scan and "contact" not in scan


def test_filters_reach_the_scan(spark, sf_dir):
    plan = plan_of(registry.JOBS["stay_quotes"](spark, sf_dir))
    scan = [line for line in plan.splitlines() if "guest_orders.parquet" in line][0]
    assert "EqualTo(channel,rooms)" in scan


def test_top_k_limits_before_the_shuffle(spark, sf_dir):
    plan = plan_of(registry.JOBS["notification_feed"](spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_access_audit_broadcasts_only_managers(spark, sf_dir):
    plan = plan_of(registry.JOBS["access_audit"](spark, sf_dir))
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert len(joins) == 3 and all("[_bucket#" in line and "BuildRight" in line for line in joins)
    assert "BroadcastNestedLoopJoin" not in plan
