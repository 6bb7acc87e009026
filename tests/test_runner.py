"""The job runner finds every (spark, tables_dir) job and writes its result."""

from faresight.__main__ import jobs


def test_runner_lists_the_public_jobs():
    found = jobs()
    assert {"backscore_fares", "stream_sliding_avg_fare", "training_report"} <= set(found)
    assert not any(name.startswith("_") for name in found)
