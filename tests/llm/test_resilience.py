"""Test corpus operators with task retries, reordered rows and executors that lack the package."""

import subprocess
import sys
from pathlib import Path

import churnlight

# Runs as a separate Spark application because the maximum number of task attempts is fixed at
# startup. Only the driver can import the package.
FLAKY_APPLICATION = """
import random
import sys

sys.path.insert(0, sys.argv[1])

from pyspark import TaskContext

from churnlight.llm.jaccard import jaccard_components
from churnlight.llm.language import fit_language_model, identify_languages
from churnlight.llm.pieces import encode_pieces
from churnlight.llm.token_export import read_tokens, write_tokens
from churnlight.llm.token_file import TokenFileWriter
from churnlight.llm.vocabularies import vocabulary_path
from churnlight.session import local_settings, start_session
from tests.llm.support import edited, prose

spark = start_session("flaky", local_settings(4, "1g") | {"spark.master": "local[4, 3]"})
spark.sparkContext.setLogLevel("OFF")


def die_once_and_reorder(batches):
    for batch in batches:
        yield batch.take(random.sample(range(batch.num_rows), batch.num_rows))
    if TaskContext.get().attemptNumber() == 0 and TaskContext.get().partitionId() % 2:
        raise RuntimeError("executor lost")


def die_once_in_the_middle_of_a_file(writer, finish=TokenFileWriter.finish):
    if TaskContext.get().attemptNumber() == 0:
        raise RuntimeError("executor lost")
    finish(writer)


def results(docs, folder):
    write_tokens(docs, folder, vocabulary_path("byte_bpe_50k.json"), end_id=0)
    labelled = identify_languages(docs, fit_language_model(docs, steps=5))
    encoded = encode_pieces(labelled.drop("score"), vocabulary_path("piece_bpe_32k.model"))
    frames = jaccard_components(docs), read_tokens(spark, folder), encoded
    return [sorted(frame.collect()) for frame in frames]


rows = [(key, edited(prose(90, key % 40), key % 3, key), "xy"[key % 2]) for key in range(200)]
docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
steady = results(docs, "steady")
TokenFileWriter.finish = die_once_in_the_middle_of_a_file
assert results(docs.mapInArrow(die_once_and_reorder, docs.schema), "flaky") == steady
"""


def test_task_retries_produce_identical_results(tmp_path):
    command = [
        sys.executable,
        "-c",
        FLAKY_APPLICATION,
        str(Path(churnlight.__file__).parents[1]),
    ]
    result = subprocess.run(command, cwd=tmp_path, capture_output=True, timeout=600)
    assert result.returncode == 0, result.stderr.decode()[-2_000:]
    baseline_files, flaky_files = (
        list(tmp_path.glob(f"{name}/data/*.pfor")) for name in ("steady", "flaky")
    )
    assert len(flaky_files) > len(baseline_files)
