import pytest

from starblend import cli


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *arguments: cli.main([str(argument) for argument in arguments])


def test_jobs_command_lists_job_descriptions(capsys):
    cli.main(["jobs"])
    assert "dataset_stats: Count reviews" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "run data out --list-length 11",
        "run data out --sample-size 0",
        "run data out --showcase 11",
        "job no_such_job data",
        "job dataset_stats data --run-dir somewhere",
    ],
)
def test_invalid_arguments_exit_before_spark_starts(monkeypatch, arguments):
    monkeypatch.setattr(cli, "build_session", lambda: pytest.fail("Spark was started"))
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
