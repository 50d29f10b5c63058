import inspect

import pytest

from tableguard.cli import main
from tableguard.jobs import JOBS
from tests.support.compare import collect_as_map


def test_every_job_accepts_session_and_data_dir_and_has_docstring():
    for job in JOBS.values():
        inspect.signature(job).bind("session", "folder")
        assert inspect.getdoc(job)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, small_dir, out, tmp_path):
    save_path = str(tmp_path / "saved")
    main(
        [
            "apply_raise",
            small_dir,
            "--out",
            out,
            "--percent",
            "50",
            "--below",
            "8000",
            "--save",
            save_path,
        ]
    )
    assert collect_as_map(
        spark.read.parquet(save_path).filter("raised"), "agent_no", "new_salary"
    ) == {9: 10500}


@pytest.mark.usefixtures("spark")
def test_sql_command_exposes_views_warnings_and_functions(small_dir, out, capsys):
    main(["rebuild_dataset", small_dir, "--out", out])
    statement = """
        SELECT concat_ws('/',
            (SELECT success_label FROM agent_scorecard WHERE agent_no = 64),
            (SELECT count(*) FROM historic_incidents), (SELECT count(*) FROM incident_log),
            (SELECT count(*) FROM my_equipment),
            add_percent(salary, 10), percent_label(23, 40), sunday_week(add_weeks(DATE '2017-01-01', 5)))
        FROM field_agent_warnings
    """
    main(["sql", out, "--statement", statement, "--user", "agent.K"])
    assert "50 %/6/3/3/7700/58 %/6" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_superseded_versions_are_listed_for_retention(small_dir, out, capsys):
    for _ in range(2):
        main(["publish_agent_role", small_dir, "--out", out])
    main(["superseded", out])
    stdout = capsys.readouterr().out
    assert "editions/agent/000001-load" in stdout and "000002" not in stdout
