"""End-to-end tests from synthetic CSV files to reports, through the library and the CLI."""

from datetime import date

import pytest

from starhouse import cli
from starhouse.errors import QualityCheckError
from starhouse.quality import gate
from starhouse.reports import rankings
from tests import frames
from tests.compare import rows_of

MOVIES_CSV = """movieId,title,genres
1,Old name,Drama
1,Harbor,Drama|Comedy
2,Harbor,Drama
3,"Say ""Hi"", Café",(no genres listed)
4,Blank,
5,Unrated,Action
"""
RATINGS_CSV = """userId,movieId,rating,timestamp
10,1,4.0,86399
10,1,1.0,86399
10,1,5.0,86400
11,1,3.5,86400
11,2,2.0,86401
12,3,0.0,-1
12,4,5.0,172800
13,99,3.0,172801
"""


def write_delivery(output_dir, ratings_csv=RATINGS_CSV):
    output_dir.mkdir(exist_ok=True)
    (output_dir / "ratings.csv").write_text(ratings_csv, encoding="utf-8")
    (output_dir / "movies.csv").write_text(MOVIES_CSV, encoding="utf-8")
    return str(output_dir / "ratings.csv"), str(output_dir / "movies.csv")


def test_quality_check_error_reports_every_failed_check(spark):
    ratings_df = frames.raw_ratings(
        spark, [(1, 1, 5.5, 1)] * 3 + [(None, 1, 0.0, 1)] * 2
    )
    with pytest.raises(QualityCheckError) as exc_info:
        gate.enforce_quality_checks(
            ratings_df, frames.raw_movies(spark, [(1, None, None), (2, "", None)])
        )
    assert exc_info.value.reason == "rating_range"
    assert exc_info.value.violations == {
        "rating_range": 3,
        "rating_user_id": 2,
        "rating_duplicates": 3,
        "movie_title": 1,
    }


def test_top_movies_breaks_rounded_mean_ties_by_rating_count(spark):
    ratings = [(n, 1, 4.5 if n == 0 else 4.0, 0) for n in range(125)]
    ratings += [(n, 2, 4.0, 0) for n in range(200)] + [
        (n, 3, None, 0) for n in range(300)
    ]
    movies_df = frames.movies(spark, [(movie, None, None) for movie in (1, 2, 3)])
    top_df = rankings.top_movies(frames.facts(spark, ratings), movies_df)
    assert rows_of(top_df.select("movie_id", "avg_rating")) == [
        (2, 4.0),
        (1, 4.0),
        (3, None),
    ]


def test_cli_exits_with_code_one_when_validation_fails(spark, tmp_path, capsys):
    ratings_path, movies_path = write_delivery(tmp_path)
    args = [
        "run",
        "--ratings",
        ratings_path,
        "--movies",
        movies_path,
        "--warehouse",
        f"{tmp_path}/w",
    ]
    assert cli.main(args) == 1
    assert "validate: refused" in capsys.readouterr().out


def test_cli_reports_daily_series_after_migration(spark, tmp_path, capsys):
    (tmp_path / "ratings").write_text("1\t2\t3\t86400\n")
    (tmp_path / "items").write_text("2|Harbor|||" + "|0" * 19)
    archive_args = ["--ratings", f"{tmp_path}/ratings", "--items", f"{tmp_path}/items"]
    warehouse_args = ["--warehouse", f"{tmp_path}/w"]
    assert (
        cli.main(
            ["migrate", *archive_args, *warehouse_args, "--output", f"{tmp_path}/csv"]
        )
        == 0
    )
    assert cli.main(["series", *warehouse_args]) == 0
    assert "1970-01-02" in capsys.readouterr().out


def test_cli_describes_every_query(capsys):
    assert cli.main(["queries"]) == 0
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())
