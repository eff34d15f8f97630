"""Tests for cluster resilience: task retries and executors without the package installed."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle

import churnlight
from churnlight.operators import correlation

# Runs as a separate Spark application because the task attempt limit is fixed at startup.
FLAKY_APPLICATION = """
import random

from pyspark import TaskContext

from churnlight.operators import salting, sizing
from churnlight.operators.joins import equal_on, join_tables
from churnlight.operators.sampling import with_draw, with_random_order
from churnlight.session import local_settings, start_session

spark = start_session("flaky", local_settings(4, "1g") | {"spark.master": "local[4, 2]"})
spark.sparkContext.setLogLevel("OFF")
sizing.BROADCAST_ROWS, salting.KEY_SAMPLE_SHARE, salting.ROWS_PER_SALT = 0, 1.0, 50


def die_once_and_reorder(batches):
    for batch in batches:
        yield batch.take(random.sample(range(batch.num_rows), batch.num_rows))
    if TaskContext.get().attemptNumber() == 0 and TaskContext.get().partitionId() % 2:
        raise RuntimeError("executor lost")


def numbered_join(base):
    population = spark.range(300).selectExpr("id AS key", "id % 2 AS label")
    joined = join_tables(population, base, equal_on("key"), ["x"])
    return sorted(with_random_order(with_draw(joined, 1), ["label"]).collect(), key=repr)


base = spark.range(0, 900, 1, 4).selectExpr("if(id % 3 = 0, 7, id % 200) AS key", "id % 2 AS x")
assert numbered_join(base.mapInArrow(die_once_and_reorder, base.schema)) == numbered_join(base)
"""


def test_results_are_deterministic_when_task_retries_reorder_rows(tmp_path):
    environment = os.environ | {"PYTHONPATH": str(Path(churnlight.__file__).parents[1])}
    command = [sys.executable, "-c", FLAKY_APPLICATION]
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, timeout=600
    )
    assert result.returncode == 0, result.stderr.decode()[-2_000:]


def test_task_code_runs_without_package_installed():
    pickled_task = cloudpickle.dumps(
        (correlation._compute_partition_moments, pa.record_batch({"x": [1.0, 3.0]}))
    )
    worker_script = (
        "import pickle, sys; sys.modules['churnlight'] = None; "
        "run, batch = pickle.load(sys.stdin.buffer); print(next(run([batch]))['mean_a'][0])"
    )
    result = subprocess.run(
        [sys.executable, "-c", worker_script], input=pickled_task, capture_output=True
    )
    assert result.stdout.strip() == b"2.0", result.stderr.decode()
