"""Inputs as a cluster has them: tables of several files, and files with old times."""

import os

import pytest

from tarmac.sources.text import read_text_lines_stream
from tarmac.streaming import jobs


@pytest.fixture(scope="module")
def split_tables(spark, data_root, tmp_path_factory) -> str:
    """The smallest message archive, as a folder of four part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    messages = spark.read.parquet(f"{data_root}/sf0.001/flight_messages.parquet")
    messages.repartition(4).write.parquet(f"{folder}/flight_messages.parquet")
    return folder


@pytest.mark.parametrize("job", ["stream_source_topic", "stream_drain_topic", "stream_late_flight_relay", "stream_tumbling_agg", "stream_report_tumbling"])
def test_stream_jobs_read_tables_of_several_files(spark, data_root, split_tables, job):
    run = getattr(jobs, job)
    assert run(spark, split_tables).count() == run(spark, f"{data_root}/sf0.001").count() > 0


def test_files_with_old_times_are_read_on_a_later_run(spark, scratch):
    folder = f"{scratch}/in"
    os.mkdir(folder)

    def run() -> int:
        lines = read_text_lines_stream(spark, folder)
        query = lines.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/state")
        query.trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()
        return spark.read.parquet(f"{scratch}/out").count()

    with open(f"{folder}/new.txt", "w") as file:
        file.write("one\n")
    assert run() == 1
    with open(f"{folder}/old.txt", "w") as file:
        file.write("two\n")
    os.utime(f"{folder}/old.txt", (1_000_000_000, 1_000_000_000))
    assert run() == 2
