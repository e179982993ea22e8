import pytest

from plaudit import cli


def test_options_are_derived_from_job_parameters():
    arguments = "topic_model_cv tables --sizes 10 20 --regressor linear".split()
    options = cli.build_parser().parse_args(arguments)
    assert (options.sizes, options.folds, options.regressor) == ([10, 20], 4, "linear")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_runs_and_saves_result(spark, tiny_site, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(["limit_rows", tiny_site, "--limit", "5", "--save", output_path])
    assert spark.read.parquet(output_path).count() == 5
