"""Every replay job writes its files, and a second run leaves them the same."""

import os

import pytest

from keyflux.__main__ import JOBS
from tests.helpers import bag

# What each job writes.
FILES = {
    "colour_counter": ["counts_topic", "quarantine"], "colour_count_report": ["report"],
    "favourite_colour_counter": ["counts_topic", "quarantine"], "choice_parse": ["staging", "quarantine"],
    "favourite_count_report": ["report"], "favourite_colour_printer": ["sentences", "misses"], "printer_report": ["report"],
    "sentence_topic_report": ["report"], "choice_payload_export": ["choice_log"], "count_topic_decode": ["decoded", "quarantine"],
    "count_topic_report": ["report"], "colour_log_ingest": ["colour_log"], "choice_log_ingest": ["choice_log"],
}


def test_every_job_on_tables_is_covered():
    assert set(JOBS) - set(FILES) == {"hero_roster_load"}


@pytest.mark.parametrize("job", sorted(FILES))
def test_replay_files(spark, scratch, data_root, job):
    def written():
        JOBS[job](spark, f"{data_root}/sf0.01", scratch)
        assert sorted(os.listdir(scratch)) == sorted(FILES[job])
        read = lambda name: spark.read.text(f"{scratch}/{name}") if name == "report" else spark.read.parquet(f"{scratch}/{name}")
        return {name: bag(read(name).drop("ts")) for name in FILES[job]}

    first = written()
    assert all(first.values()) and written() == first
