"""Physical plans: pushed filters, pruned columns, bounded top-k, no Python in the hot paths."""

from dinelens.plans import runners


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_places_plan(spark, small):
    plan = _plan(runners.top_three_places_by_cuisine(spark, small))
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema" in plan


def test_cadence_needs_no_window(spark, small):
    plan = _plan(runners.avg_hours_between_visits(spark, small))
    assert "Window" not in plan
    assert "HashAggregate" in plan


def test_raw_scans_prune_columns(spark, small):
    plan = _plan(runners.place_rating_summary(spark, small))
    # Only the nested visit history and the id are read from diner documents.
    assert "interest" not in plan.split("ReadSchema", 1)[1].split("\n", 1)[0]


def test_latest_profiles_use_partial_aggregation(spark, small):
    plan = _plan(runners.latest_user_profiles(spark, small))
    assert plan.count("HashAggregate") + plan.count("SortAggregate") + plan.count("ObjectHashAggregate") >= 2
    assert "Window" not in plan
