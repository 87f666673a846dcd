"""Task count scales with input size, without increasing task size or changing results."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelforge.jobs import JOBS
from panelforge.session import TASK_BYTES_KEY, limit_task_size
from tests.building import month_end, raw_table, write_inputs
from tests.comparing import assert_same_rows

SPLIT = "spark.sql.files.maxPartitionBytes"
PARTITIONS = "spark.sql.shuffle.partitions"
STOCK_JOBS = [
    "clean_stock_panel",
    "prepare_all_datasets",
    "clean_vendor_stock_file",
    "attach_fundamentals",
    "conflicting_duplicates",
]


def test_limit_task_size_tunes_only_large_inputs_and_never_enlarges_tasks(spark):
    session = spark.newSession()
    session.conf.set(SPLIT, "1m")
    original_conf = session.conf.getAll
    limit_task_size(session, 16 << 20)
    assert session.conf.getAll == original_conf
    for n_bytes in (4 << 30, 1 << 30):
        limit_task_size(session, n_bytes)
        assert (session.conf.get(SPLIT), session.conf.get(PARTITIONS)) == ("1m", "1024")


@pytest.mark.parametrize("name", STOCK_JOBS)
def test_task_count_scales_with_file_size(spark, tmp_path, name):
    data_dir = write_inputs(
        tmp_path,
        firm_reports=raw_table("cusip,date,atq", [("A", "31/01/2020", 1)]),
        factor_monthly=raw_table("name,date,ret", [("size", month_end(1), 0.1)]),
    )
    returns = np.random.default_rng(0).random(4000)
    rows = [
        (n % 99, month_end(1 + n % 31), value, "A") for n, value in enumerate(returns)
    ]
    stocks_path = tmp_path / "stock_monthly.parquet"
    pq.write_table(
        raw_table("permno,date,ret,cusip", rows), stocks_path, row_group_size=200
    )
    session = spark.newSession()
    sc = spark.sparkContext
    n_tasks = 2 * sc.defaultParallelism + 8
    session.conf.set(TASK_BYTES_KEY, stocks_path.stat().st_size // n_tasks)

    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        small_task_result = JOBS[name](session, data_dir).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(name))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= n_tasks
    assert_same_rows(small_task_result, JOBS[name](spark, data_dir))
