import os

from nestflow.session import new_work_dir
from nestflow.sources.files import stream_whole_files

# Made-up files, some of them damaged on purpose.
FILES = {
    "orders/dt=1/a b+c.json": '[{"order_id": 1}, {"order_id": 2}]',
    "orders/copy.json": '[{"order_id": 1}, {"order_id": 2}]',
    "orders/none.json": "[]",
    "orders/bad.json": "{",
    "profiles/p.json": '[{"score": 1}, 3]',
    "campaigns/c.json": '[{"id": 1, "cards": [{"customerRules": [{"ruleid": "r"}]}, {}]}, {"title": "no id"}]',
    "elsewhere/x.json": "{}",
    "top.json": "{}",
}


def write(root, names):
    for name in names:
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w") as out:
            out.write(FILES[name])


def test_files_of_a_batch_are_looked_up_in_few_tasks(spark):
    work = new_work_dir(spark, "test-lookup")
    os.makedirs(f"{work}/landing")
    for i in range(40):
        with open(f"{work}/landing/{i}.json", "w") as out:
            out.write("{}")
    sink = stream_whole_files(spark, f"{work}/landing").writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
    query = sink.trigger(availableNow=True).start(f"{work}/files")
    query.awaitTermination()
    assert spark.read.parquet(f"{work}/files").count() == 40
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(query.runId) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages) <= 16
