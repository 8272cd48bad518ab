"""Test the jobs through the CLI on plain text files. All input lines are synthetic, some intentionally malformed."""

import pytest

from tastemine.cli import main
from tastemine.plans.graphs_sql import CO_RATING_GRAPH
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_output_lines,
    write_text,
)

FILES = {
    "ratings.dat": [
        *("1::2::5::0", "3::02::4::0", "2::2::3::0", "1::10::2::0", "cut::"),
        *("2::10::4::0", "3::99::1::0", "9::2::1::0", "3::2::4::1", ""),
    ],
    "users.dat": [
        "1::F::1::1::1",
        "1::M::1::1::1",
        "2::F::1::1::1",
        "3::M::1::1::1",
        "4::F::1::1::1",
    ],
    "movies.dat": ['2::"One, two (1999)::Chase|Farce', "10::Ten (2001)::Farce"],
    "ratings.csv": [
        *(
            "user,movie,rating",
            "1,1,5",
            "1,2,3",
            "1,3,1",
            "2,1,4",
            "2,2,3",
            "2,3,2",
            "2,4,5",
        ),
        *(
            "user,movie,rating",
            "3,1,1",
            "3,2,5",
            "3,4,2",
            "3,5,4",
            "1,4,2",
            "1,5,5",
            "1,6,3",
        ),
    ],
    "pairs.csv": ["user,movie", "1,6", "1,5", "1,4", "1,x", "9,1"],
    "points.csv": ["0,0,b", "1.0,0,b", "3,0,a", "10,0", "10,0,c", "14,0.0,c"],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that resolves ``FILES`` names and arguments starting with ``out`` under ``tmp_path``."""
    input_paths = {
        name: write_text(tmp_path / name, lines) for name, lines in FILES.items()
    }

    def run_command(command):
        main(
            [
                (
                    str(tmp_path / arg)
                    if arg.startswith("out")
                    else input_paths.get(arg, arg)
                )
                for arg in command.split()
            ]
        )
        return tmp_path / "out"

    return run_command


def test_movie_gender_means_and_rejected_lines(spark, run):
    out_dir = run("movie-gender-means ratings.dat users.dat out")
    assert read_output_lines(out_dir / "means.txt") == [
        "2,F,3.0",
        "2,M,4.3333335",
        "10,F,4.0",
        "10,M,2.0",
        "99,M,1.0",
    ]
    assert_rows_equal(
        spark.read.parquet(str(out_dir / "rejected_ratings")),
        [(5, 1, "cut::", "malformed"), (10, 1, "", "blank")],
    )


def test_rerun_overwrites_results_and_preserves_unrelated_files(run):
    out_dir = run("movie-gender-means ratings.dat users.dat out")
    write_text(out_dir / "means.txt" / "part-99999", ["left by a stopped run"])
    write_text(out_dir / "notes", ["not the job's"])
    run("genres-gender-means ratings.dat users.dat movies.dat out --single-file")
    lines = read_output_lines(out_dir / "means.txt")
    assert lines == [
        "Chase|Farce,F,3.0",
        "Chase|Farce,M,4.3333335",
        "Farce,F,4.0",
        "Farce,M,2.0",
    ]
    assert (out_dir / "notes").exists()


def test_frequent_sets(run):
    assert read_output_lines(
        run("frequent-sets 1 ratings.dat users.dat 1 out") / "itemsets.case1_1.txt"
    ) == [
        "(2), (10), (99)",
        "(2, 10), (2, 99)",
    ]
    assert read_output_lines(
        run("frequent-sets 2 ratings.dat users.dat 2 out") / "itemsets.case2_2.txt"
    ) == ["(2)"]


def test_neighbor_recommender(run):
    out_dir = run("neighbor-recommender ratings.csv pairs.csv out")
    assert read_output_lines(out_dir / "predictions.csv") == [
        "UserId,MovieId,Pred_rating",
        "1,4,5.0",
        "1,5,4.0",
        "1,6,3.0",
    ]
    buckets = ["<1: 2", "[1,2): 1", "[2,3): 0", "[3,4): 0", ">=4: 0"]
    assert read_output_lines(out_dir / "errors.txt") == [
        *buckets,
        f"RMSE: {(10 / 3) ** 0.5}",
    ]


def test_factor_recommender(run):
    lines = read_output_lines(
        run("factor-recommender ratings.csv pairs.csv out --rank 2 --iterations 3")
        / "predictions.csv"
    )
    assert [line.rpartition(",")[0] for line in lines] == [
        "UserId,MovieId",
        "1,4",
        "1,5",
        "1,6",
    ]
    assert lines[-1] == "1,6,3.0"


def test_saved_model_scores_pairs_without_retraining(run):
    training_run_lines = read_output_lines(
        run("factor-recommender ratings.csv pairs.csv out --iterations 2")
        / "predictions.csv"
    )
    scoring_run_lines = read_output_lines(
        run("score-pairs out/factors pairs.csv out2").with_name("out2")
        / "predictions.csv"
    )
    assert scoring_run_lines == [
        line for line in training_run_lines if not line.startswith("1,6,")
    ]


def test_analyze_runs_analysis_by_name(spark, run, odd_dir):
    out_dir = run(f"analyze co_rating_graph {odd_dir} out")
    for name in ("result", "edges"):
        assert_matches_sql(
            spark.read.parquet(str(out_dir / name)), odd_dir, CO_RATING_GRAPH
        )


def test_hierarchical_clustering(run):
    out_dir = run(
        "hierarchical-clustering points.csv 2 out --dimensions 2 --naming majority"
    )
    assert read_output_lines(out_dir / "clusters.txt" / "file_id=1") == [
        *(
            "cluster:b",
            "[0, 0, 'b']",
            "[1.0, 0, 'b']",
            "[3, 0, 'a']",
            "Number of points in this cluster:3",
            "",
        ),
        *(
            "cluster:c",
            "[10, 0, 'c']",
            "[14, 0.0, 'c']",
            "Number of points in this cluster:2",
            "",
        ),
        "Number of points wrongly assigned:1",
    ]


def test_community_detection_writes_to_two_directories(run):
    out_dir = run("community-detection ratings.csv out out2")
    assert read_output_lines(out_dir / "communities.txt") == ["[1]", "[2]", "[3]"]
    scores = read_output_lines(out_dir.with_name("out2") / "betweenness.txt")
    assert scores == [f"({a},{b},1.0)" for a in "123" for b in "123" if a != b]


@pytest.mark.parametrize("rescore", [0, 1])
def test_best_modularity_keeps_triangle_in_one_community(run, rescore):
    out_dir = run(
        f"community-detection ratings.csv out out --credit paths --stop best --rescore {rescore}"
    )
    assert read_output_lines(out_dir / "communities.txt") == ["[1,2,3]"]


@pytest.mark.parametrize(
    ("option", "lines"), [("", ["[1,2,3]"]), ("--keep-fall", ["[1]", "[2]", "[3]"])]
)
def test_divisive_communities_stops_at_first_cut_of_triangle(run, option, lines):
    assert (
        read_output_lines(
            run(f"divisive-communities ratings.csv out {option}") / "communities.txt"
        )
        == lines
    )


def test_load_holdout_files_is_idempotent(spark, run):
    run("load-holdout-files ratings.csv pairs.csv out")
    out_dir = run("load-holdout-files ratings.csv pairs.csv out")
    assert spark.read.parquet(str(out_dir / "ratings")).count() == 14
    assert_rows_equal(
        spark.read.parquet(str(out_dir / "test_pairs")),
        [(2, 1, 6), (3, 1, 5), (4, 1, 4), (6, 9, 1)],
    )
    assert_rows_equal(
        spark.read.parquet(str(out_dir / "test_pairs_quarantine")), [(5, 1, "1,x")]
    )


@pytest.mark.parametrize(
    "command",
    [
        "hierarchical-clustering points.csv 0 out",
        "hierarchical-clustering points.csv 2 out --naming last",
        "frequent-sets 3 ratings.dat users.dat 1 out",
        "frequent-sets 1 ratings.dat users.dat 0 out",
        "edge-betweenness ratings.csv out --credit halves",
        "community-detection ratings.csv out out --stop never",
        "analyze everything data out",
    ],
)
def test_invalid_arguments_raise_before_writing_output(run, tmp_path, command):
    with pytest.raises(ValueError):
        run(command)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("command", "report"),
    [
        (
            "frequent-sets 1 {0}/ratings_dat.parquet {0}/users_dat.parquet 6 out",
            "itemsets.case1_6.txt",
        ),
        (
            "frequent-sets 2 {0}/ratings_dat.parquet {0}/users_dat.parquet 4 out",
            "itemsets.case2_4.txt",
        ),
        ("community-detection {0}/ratings_csv.parquet out out", "communities.txt"),
    ],
)
def test_reports_are_unchanged_when_lines_are_built_in_chunks(
    run, sample_dir, command, report
):
    unchunked_lines = read_output_lines(run(command.format(sample_dir)) / report)
    assert any(line.count(",") > 2 for line in unchunked_lines)
    assert (
        read_output_lines(
            run(f"{command.format(sample_dir)} --line-entries 2") / report
        )
        == unchunked_lines
    )
