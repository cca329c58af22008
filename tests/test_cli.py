"""The command line runs one job or the daily run in the active session."""

from tickframe.__main__ import find_job, main


def test_job_command_writes_result(spark, sf001, scratch):
    out = f"{scratch}/pe"
    main(["job", "pe_ratios", "--tables", sf001, "--out", out])
    assert spark.read.parquet(out).count() == find_job("pe_ratios")(spark, sf001).count()


def test_refresh_command_prints_manifest(spark, sf001, scratch, capsys):
    main(["refresh", "--tables", sf001, "--out", f"{scratch}/run", "--run-ts", "2024-03-04T15:06:07"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 5
    assert all(line.split("\t")[2].endswith("_03042024150607") for line in lines)
