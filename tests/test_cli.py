"""The command-line runner finds every query and writes a result."""

from __future__ import annotations

from reelstats import cli
from reelstats.plans import jobs
from reelstats.session import new_output_dir
from tests.conftest import rows_of


def test_runs_a_query(spark, sf0001):
    out = new_output_dir(spark, "cli")
    assert cli.main(["worst_movies", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_line_jobs_read_text_files(spark, sf0001, tmp_path):
    """A data folder may hold the delivered files themselves in place of a table of their lines."""
    lines = spark.read.parquet(f"{sf0001}/rating_lines.parquet")
    lines.select("line").write.option("lineSep", "\n").text(str(tmp_path / "rating_lines"))
    out = new_output_dir(spark, "cli")
    assert cli.main(["ratings_breakdown_java_job", str(tmp_path), "--output", out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(jobs.ratings_breakdown_java_job(spark, sf0001))


def test_shows_rows(spark, sf0001, capsys):
    assert cli.main(["rating_histogram", sf0001, "--show", "3"]) == 0
    assert "n_ratings" in capsys.readouterr().out
