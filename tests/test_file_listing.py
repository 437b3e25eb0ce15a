from __future__ import annotations

from trackweave.sources.logs import stream_sensor_log
from trackweave.streaming.runs import StreamRun, await_all


def test_micro_batch_does_not_launch_one_task_per_file(spark, tmp_path):
    n_files = 40 + 4 * spark.sparkContext.defaultParallelism
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    for log_id in range(n_files):
        (log_dir / f"{log_id}.log").write_text("a line made up for the test")
    run = StreamRun(f"{tmp_path}/checkpoint", until="caught_up")
    query = run.append(
        "lines", stream_sensor_log(spark, str(log_dir)), f"{tmp_path}/lines"
    )
    await_all([query])

    status_tracker = spark.sparkContext.statusTracker()
    jobs = map(status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(query.runId))
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    assert max(stage.numTasks for stage in stages) < n_files
    assert spark.read.parquet(f"{tmp_path}/lines").count() == n_files
