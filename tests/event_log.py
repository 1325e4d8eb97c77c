"""Helpers for inspecting physical plans and task metrics in the Spark event log."""

import json
import re

# Matches cross and nested loop joins, row-at-a-time Python UDFs, exact percentiles (which buffer
# all values), and unpartitioned windows.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|\w*Aggregate.*\b(percentile|median)\("
    r"|Window .*windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))"
)


class EventLog:
    def __init__(self, spark, log_dir):
        self.bus = spark.sparkContext._jsc.sc().listenerBus()
        self.path = next(log_dir.glob("local-*"))
        self.position = 0

    def read_new(self):
        """Return the events logged since the previous call."""
        self.bus.waitUntilEmpty()
        with self.path.open("rb") as file:
            file.seek(self.position)
            lines = [line for line in file if line.endswith(b"\n")]
        self.position += sum(map(len, lines))
        return [json.loads(line) for line in lines]


def find_unscalable_operators(events):
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    operator_names = set()
    while nodes:
        node = nodes.pop()
        nodes += node["children"]
        if UNSCALABLE_OPERATOR_PATTERN.match(node["simpleString"]):
            operator_names.add(node["nodeName"])
    return operator_names


def max_shuffle_read_rows(events):
    """Return the maximum number of shuffle records read by a single task."""
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )


def shuffled_bytes(events):
    """Return the total shuffle bytes written across all tasks."""
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )


def shuffled_rows(events):
    """Return the total shuffle records written across all tasks."""
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def count_file_scans(events, pattern):
    """Count the planned file scans whose description matches ``pattern``."""
    start_events = [
        event for event in events if event["Event"].endswith("ExecutionStart")
    ]
    nodes = [event["sparkPlanInfo"] for event in start_events]
    count = 0
    while nodes:
        node = nodes.pop()
        nodes += node["children"]
        count += node["nodeName"].startswith("Scan") and bool(
            re.search(pattern, str(node))
        )
    return count
