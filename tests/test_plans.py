"""Physical plan shape: pushed-down scans, broadcast lookups, top-k, no Python evaluation."""

import pytest

from fareflow.operators import quality
from fareflow.plans import jobs
from fareflow.sources.tables import read_raw_trips, trips_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.mark.parametrize(
    "name",
    ["hourly_demand", "zone_revenue_efficiency", "duration_anomalies", "airport_zone_detail", "borough_flow_matrix"],
)
def test_reports_stay_in_the_jvm(spark, small_dir, name):
    text = _formatted(getattr(jobs, name)(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    text = _formatted(jobs.hourly_demand(spark, small_dir))
    assert "PushedFilters: [IsNotNull(fare_amount), IsNotNull(trip_distance), IsNotNull(passenger_count)" in text
    read_schema = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert read_schema and all("total_amount" not in line and "store_and_fwd_flag" not in line for line in read_schema)


def test_zone_lookup_is_broadcast(spark, small_dir):
    text = _formatted(jobs.zone_revenue_efficiency(spark, small_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_anomaly_top_k_avoids_a_full_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in _formatted(jobs.duration_anomalies(spark, small_dir))


def test_threshold_is_a_scalar_subquery_not_a_join(spark, small_dir):
    text = _formatted(jobs.hourly_demand(spark, small_dir))
    assert "Subquery" in text and "NestedLoopJoin" not in text


def test_repeated_rows_are_counted_by_digest(spark, small_dir):
    text = _formatted(quality.duplicate_rows_by_file(read_raw_trips(spark, trips_path(small_dir))))
    shuffled = [line for line in text.splitlines() if "hashpartitioning" in line]
    assert shuffled and all("fare_amount" not in line for line in shuffled)


def test_zone_medians_need_no_sort_of_the_trips(spark, small_dir):
    text = _formatted(jobs.approx_zone_fare_median(spark, small_dir))
    assert "ObjectHashAggregate" not in text and "SortAggregate" not in text
