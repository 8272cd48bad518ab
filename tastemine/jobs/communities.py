"""Edge betweenness and community detection jobs that read a ratings CSV file and write sorted text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemine.jobs.inputs import job_inputs
from tastemine.operators.graph.betweenness import (
    CREDIT_RULES,
    to_score_levels,
    directed_betweenness,
    compute_edge_credit,
)
from tastemine.operators.graph.communities import (
    PRUNE_THRESHOLD,
    cut_at_best_modularity,
    cut_until_modularity_falls,
    run_girvan_newman,
    rescored_levels,
)
from tastemine.operators.graph.components import Graph
from tastemine.operators.graph.edges import EDGE_KEYS, co_rating_edges
from tastemine.scratch import materialize
from tastemine.session import BackgroundActions
from tastemine.sinks.output import OutputFolder
from tastemine.sinks.reports import LINE_ENTRIES, community_lines, edge_line
from tastemine.sources.layouts import RATINGS_CSV

STOP_RULES = ("after-fall", "before-fall", "best")


def edge_betweenness(
    spark: SparkSession,
    ratings: str,
    output: str | None = None,
    credit: str = "equal",
    single_file: bool = False,
) -> DataFrame:
    """Compute betweenness for both directions of every co-rating edge and write lines like ``(3,4,9.0)``.

    Returns ``(src, dst, betweenness, line)``.
    """
    folder = OutputFolder(spark, output)
    edge_credits = materialize(
        compute_edge_credit(_read_graph(folder, ratings, credit), credit)
    )
    return _write_betweenness(folder, edge_credits, single_file)


def community_detection(
    spark: SparkSession,
    ratings: str,
    communities_output: str | None = None,
    betweenness_output: str | None = None,
    credit: str = "equal",
    stop: str = "after-fall",
    prune_above: float = PRUNE_THRESHOLD,
    rescore: int = 0,
    single_file: bool = False,
    line_entries: int = LINE_ENTRIES,
) -> DataFrame:
    """Cut the highest-betweenness edges until modularity decreases and write each community like ``[1,2,3]``.

    ``stop`` is ``after-fall`` to keep, or ``before-fall`` to undo, the first cut that lowers modularity after the
    edges above ``prune_above`` are pruned. With ``best``, each connected component is instead cut where its standard
    modularity is highest. Betweenness is recomputed after each of the first ``rescore`` cuts.

    The original graph's betweenness is written to ``betweenness_output``, which defaults to the same folder.
    ``line_entries`` limits how many entries one task sorts for the report. Returns ``(user_id, community_id)``.
    """
    if stop not in STOP_RULES:
        raise ValueError(f"stop must be one of {STOP_RULES}, got {stop!r}")
    folder = OutputFolder(spark, communities_output)
    betweenness_folder = OutputFolder(spark, betweenness_output or folder.root)
    graph = _read_graph(folder, ratings, credit)
    edge_credits = materialize(compute_edge_credit(graph, credit))
    with BackgroundActions(spark) as background:
        background.start(
            lambda: _write_betweenness(betweenness_folder, edge_credits, single_file)
        )
        score_levels = (
            rescored_levels(graph, rescore, credit)
            if rescore
            else to_score_levels(edge_credits, credit)
        )
        if stop == "best":
            communities = cut_at_best_modularity(score_levels)
        else:
            communities = cut_until_modularity_falls(
                score_levels, prune_above, undo_fall=stop == "before-fall"
            )
        members = communities.selectExpr(
            "vertex AS user_id", "community AS community_id"
        )
        members = folder.write_table("communities", members)
        lines = community_lines(members, line_entries)
        folder.write_text(
            "communities.txt", lines, ["community_id"], single_file=single_file
        )
    return members


def divisive_communities(
    spark: SparkSession,
    ratings: str,
    output: str | None = None,
    credit: str = "paths",
    keep_fall: bool = False,
    single_file: bool = False,
    line_entries: int = LINE_ENTRIES,
) -> DataFrame:
    """Run Girvan-Newman on each connected component until its modularity decreases.

    Betweenness is recomputed after every cut. The cut that lowers modularity is undone unless ``keep_fall`` is set.
    Each community is written like ``[1,2,3]``. Returns ``(user_id, component_id, community_id, n_cuts)``.
    """
    folder = OutputFolder(spark, output)
    communities = run_girvan_newman(
        _read_graph(folder, ratings, credit), credit, undo_fall=not keep_fall
    )
    members = folder.write_table(
        "communities",
        communities.toDF("user_id", "component_id", "community_id", "n_cuts"),
    )
    lines = community_lines(members.select("user_id", "community_id"), line_entries)
    folder.write_text(
        "communities.txt", lines, ["community_id"], single_file=single_file
    )
    return members


def _read_graph(folder: OutputFolder, ratings: str, credit: str) -> Graph:
    """Build the co-rating graph from a ratings file, failing fast on an unknown ``credit`` rule."""
    if credit not in CREDIT_RULES:
        raise ValueError(f"credit must be one of {CREDIT_RULES}, got {credit!r}")
    with job_inputs(folder) as inputs:
        return Graph.of(
            co_rating_edges(inputs.records("ratings", ratings, RATINGS_CSV))
        )


def _write_betweenness(
    folder: OutputFolder, edge_credits: DataFrame, single_file: bool
) -> DataFrame:
    scores = directed_betweenness(edge_credits).withColumn("line", edge_line())
    folder.write_text("betweenness.txt", scores, EDGE_KEYS, single_file=single_file)
    return scores
