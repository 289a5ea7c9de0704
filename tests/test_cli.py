"""The command line lists jobs and runs one into an output folder."""

from __future__ import annotations

from marquee.__main__ import jobs, main
from tests.conftest import sf_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in jobs())
    assert "monthly_audience" in jobs() and "load_movie_database" in jobs()


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "months")
    assert main(["run", "month_list", "--root", sf_dir("sf0.01"), "--out", out]) == 0
    got = [r.month for r in spark.read.parquet(out).collect()]
    assert sorted(got) == [r.month for r in spark.read.parquet(out).orderBy("month").collect()]
    assert len(got) > 0


def test_unknown_job_is_an_error():
    assert main(["run", "no_such_job", "--root", "/nowhere"]) == 2


def test_filters_reach_the_report(spark, tmp_path):
    root = sf_dir("sf0.01")
    got = {}
    for name, choice in {"all": [], "range": ["--months", "2026-02..2026-03"], "list": ["--months", "2026-02,2026-03"],
                         "genre": ["--months", "2026-02", "--genres", "드라마,액션"]}.items():
        assert main(["run", "monthly_audience", "--root", root, "--out", str(tmp_path / name), *choice]) == 0
        got[name] = {r[0]: r[1] for r in spark.read.parquet(str(tmp_path / name)).collect()}
    assert got["range"] == got["list"] == {m: n for m, n in got["all"].items() if m in ("2026-02", "2026-03")}
    assert 0 < got["genre"]["2026-02"] < got["all"]["2026-02"]
    page = str(tmp_path / "page")
    assert main(["run", "dashboard_render", "--root", root, "--out", page, "--months", "2026-02", "--genres", "드라마,액션"]) == 0
    shown = spark.read.parquet(page).where("section = 'monthly_audience'").collect()
    assert [(r.label, r.x) for r in shown] == list(got["genre"].items())
    assert main(["run", "month_list", "--root", root, "--months", "2026-02"]) == 2
