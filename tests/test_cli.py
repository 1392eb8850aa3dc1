"""The command line lists the jobs and exports a job's result."""

from __future__ import annotations

import os

import pytest

from podium import jobs
from podium.__main__ import job_names, main
from podium.sources.sinks import read_csv_export


def test_job_list_holds_the_public_jobs():
    names = job_names()
    assert "medals_by_country" in names and "trend_report" in names
    assert not [n for n in names if n.startswith("_")]
    assert "stored_model" not in names


def test_export_from_the_command_line(spark, sf0001, scratch, capsys):
    out = os.path.join(scratch, "modal")
    main(["modal_country", sf0001, "--csv", out])
    assert capsys.readouterr().out.strip().startswith(out)
    back = read_csv_export(spark, out, "country string").collect()
    assert len(back) == 1 and back[0]["country"]


def test_parameters_from_the_command_line(spark, sf0001, scratch):
    choices = {(r.parameter, r.value): r.n_entries for r in jobs.parameter_choices(spark, sf0001).collect()}
    code = min(value for parameter, value in choices if parameter == "noc")
    out = os.path.join(scratch, "trend")
    main(["trend_athletes", sf0001, "--codes", code, "--seasons", "Summer", "--years", "1900", "2100", "--csv", out])
    got = read_csv_export(spark, out, jobs.trend_athletes(spark, sf0001).schema).collect()
    want = jobs.trend_athletes(spark, sf0001, [code], ["Summer"], (1900, 2100)).collect()
    assert sorted(got) == sorted(want) and {r.season for r in want} <= {"Summer"}


def test_parameter_that_a_job_lacks(sf0001, capsys):
    with pytest.raises(SystemExit):
        main(["golds_by_age", sf0001, "--city", "Elel"])
    assert "takes no city" in capsys.readouterr().err
