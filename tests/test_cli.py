from cabmetrics.cli import jobs, main


def test_every_job_is_reachable():
    names = jobs()
    assert len(names) == 70 and "ingest_trips_parquet" in names


def test_run_a_job_to_a_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "hourly")
    assert main(["trips_by_hour", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 24
