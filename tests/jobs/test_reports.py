"""Test reports with approximate values or unspecified JSON formatting against exact Python results."""

from collections import defaultdict
from math import ceil, floor

from instep.jobs import reports
from tests.support import decode, landed, newest, records


def test_table_duration_percentiles(spark, data_dir):
    durations = [
        {**metric, "client_id": metric["client_id"] or ""}
        for metric in landed(data_dir, "sync_metrics")
        if metric["metric_name"] == "duration" and metric["metric_value"] is not None
    ]
    durations_by_table = defaultdict(list)
    for metric in newest(durations, ["run_id", "table_name", "client_id"], "seq"):
        durations_by_table[metric["table_name"]].append(metric["metric_value"])

    rows = records(reports.table_duration_percentiles(spark, data_dir))

    assert len(rows) == len(durations_by_table)
    for row in rows:
        values = sorted(durations_by_table[row["table_name"]])
        assert (row["observations"], row["max_ms"]) == (len(values), values[-1])
        for percentile in (50, 95, 99):
            min_rank = max(floor((percentile - 1) * len(values) / 100), 1)
            max_rank = ceil((percentile + 1) * len(values) / 100)
            assert row[f"p{percentile}_ms"] in values[min_rank - 1 : max_rank]
