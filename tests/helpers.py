"""Test helpers for comparing results and reading job output."""

import json
import math
from contextlib import contextmanager
from pathlib import Path
from tempfile import mkdtemp
from types import SimpleNamespace

import duckdb
from pyspark.sql import DataFrame

from tastemine.scratch import materialize


def table(spark, rows, schema):
    """Return ``rows`` as a materialized DataFrame, which is much faster to read repeatedly than a Python list."""
    return materialize(spark.createDataFrame(list(rows), schema))


def run_sql(data_dir, sql):
    """Run DuckDB SQL on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def assert_matches_sql(df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def assert_rows_equal(actual, expected):
    """Assert that both inputs have the same rows, ignoring order and floating-point rounding error."""
    actual, expected = (_sort_rows(rows) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def read_output_lines(folder):
    """Return the lines of a text output directory, reading its part files in name order."""
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def write_text(path, lines):
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark, folder):
    """Collect per-task metrics from a Spark event log for the jobs run inside the block.

    On exit, the yielded object has per-task lists of input rows (``read``), output rows (``stored``),
    shuffle read rows (``fetched``), shuffle write rows (``shuffled``) and shuffle write bytes (``shuffled_bytes``).
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(mkdtemp(dir=folder))
    metrics = SimpleNamespace()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
        context.listenerBus().waitUntilEmpty(120_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "work", encoding="utf-8") as events:
        tasks = [
            json.loads(event)["Task Metrics"]
            for event in events
            if '"Task Metrics"' in event
        ]
    metrics.read = [task["Input Metrics"]["Records Read"] for task in tasks]
    metrics.stored = [task["Output Metrics"]["Records Written"] for task in tasks]
    metrics.fetched = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    metrics.shuffled = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ]
    metrics.shuffled_bytes = [
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    ]


def assert_survives_executor_loss(df, folder):
    """Assert that ``df`` returns the same rows when recomputed after losing some of its shuffle outputs."""
    expected = df.collect()
    _simulate_executor_loss(df.sparkSession)
    with work_done(df.sparkSession, folder) as metrics:
        assert_rows_equal(df, expected)
    assert expected and sum(metrics.shuffled) > 0


def _simulate_executor_loss(spark):
    """Unregister every third map output of each shuffle to simulate losing one of three executors."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffles = tracker.shuffleStatuses().values().iterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index in range(0, len(shuffle.mapStatuses()), 3):
            shuffle.removeMapOutput(map_index, block_manager_id)
    tracker.incrementEpoch()


def _sort_rows(rows):
    rows = rows.collect() if isinstance(rows, DataFrame) else rows

    def sort_key(row):
        floats = [f"{value + 0.0:.6f}" for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-9)
    return a == b and isinstance(a, float) == isinstance(b, float)
