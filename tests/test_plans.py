"""The physical plans keep to the design: no Python UDFs, no cartesian products, pruned scans."""

import re

import pytest

from renewcast.plans import contracts, gate, levels, scoring


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [gate.clean_visits, gate.usage_counts, gate.visit_profile, contracts.label_renewals,
                                 levels.stratified_split, scoring.rank_by_probability, scoring.pr_curve])
def test_no_python_and_no_cartesian_product(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan


def test_visit_scans_read_only_needed_columns(spark, sf001):
    plan = executed(gate.usage_counts(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    visit_reads = [s for s in schemas if "entry_ts" in s]
    assert visit_reads, plan
    for s in visit_reads:
        assert "venue" not in s and "entry_device" not in s and "late_exit_minutes" not in s


def test_contract_filters_reach_the_scan(spark, sf001):
    plan = executed(contracts.pending_contracts(spark, sf001))
    assert "PushedFilters" in plan
