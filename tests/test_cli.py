"""The command line lists every job and runs one."""

from martlet.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "customer_mart_build" in names and "region_stats" in names
    assert set(names) == set(available_jobs())


def test_runs_a_job(spark, data_dir, tmp_path):
    out = tmp_path / "top_regions"
    main(["top_regions", f"{data_dir}/sf0.001", "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == 3
