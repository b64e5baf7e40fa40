"""The shared working folder of a session."""

from aulametrics.session import new_run_dir, work_dir


def test_working_folder_stays_the_same_over_many_calls(spark):
    first = work_dir(spark)
    assert {work_dir(spark) for _ in range(300)} == {first}
    assert spark.range(5).checkpoint().count() == 5


def test_run_folders_are_new_each_time(spark):
    assert new_run_dir(spark, "run") != new_run_dir(spark, "run")
