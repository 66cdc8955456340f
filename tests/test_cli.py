"""The command-line runner finds every job and runs one."""

from vigil.__main__ import main


def test_runs_a_job(spark, sf001, capsys):
    main(["top_weapons", sf001, "--show", "3"])
    out = capsys.readouterr().out
    assert "weaptype1_txt" in out and "only showing top 3 rows" in out
