"""Structure, betweenness and communities of the co-rating graph, which links users with at least three common movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemine.jobs.communities import (
    community_detection,
    divisive_communities,
    edge_betweenness,
)
from tastemine.operators.graph import (
    betweenness,
    biconnected,
    communities,
    paths,
    triangles,
)
from tastemine.operators.graph.components import Graph
from tastemine.operators.graph.cores import compute_dense_core
from tastemine.operators.graph.edges import EDGE_KEYS, adjacency_lists, co_rating_edges
from tastemine.operators.graph.modularity import modularity
from tastemine.operators.graph.spanning import user_groups
from tastemine.operators.ratings import current_ratings, filter_valid_ratings
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.operators.summaries import group_profiles
from tastemine.sinks.output import OutputFolder
from tastemine.sinks.reports import community_lines
from tastemine.sources.tables import read_table, table_path


def edge_betweenness_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each edge's betweenness in both directions from the raw input, and write it to a sorted file.

    For every root, each vertex splits its credit equally among its BFS parents, so the scores for the two directions
    may differ.
    """
    return edge_betweenness(spark, table_path(data_dir, "ratings_csv"), output)


def community_detection_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect communities in the raw input by removing edges until modularity decreases, and write a report.

    Betweenness is computed once. Edges scoring above 6.185 are removed first, then the rest in descending order. Users
    who lose all edges become singleton communities.
    """
    return community_detection(spark, table_path(data_dir, "ratings_csv"), output)


def divisive_communities_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect communities in the raw input with the Girvan-Newman algorithm, and write a report.

    Each connected component's highest-betweenness edges are removed for as long as its modularity does not decrease,
    with betweenness recomputed after every cut. ``n_cuts`` is the number of cuts made.
    """
    return divisive_communities(spark, table_path(data_dir, "ratings_csv"), output)


def co_rating_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edge list, with the number of co-rated movies for each edge.

    All ratings count, including null ones, and repeated ratings of a movie count once.
    """
    return OutputFolder(spark, output).write_table(
        "edges", _load_edges(spark, data_dir)
    )


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's degree and neighbours."""
    return adjacency_lists(_load_edges(spark, data_dir)).toDF(
        "user_id", "degree", "neighbor_ids"
    )


def vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient.

    A ``coefficient`` near 1 indicates a user within a single community, and one near 0 a user who links several.
    """
    return triangles.count_vertex_triangles(
        _load_edges(spark, data_dir)
    ).withColumnRenamed("vertex", "user_id")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component, identified by its lowest user ID, and the component's size.

    Users with no edges are not in the graph and are omitted.
    """
    members = _load_group_members(spark, data_dir)
    sizes = aggregate_for_skew_join(
        members, ["community_id"], F.count("*").alias("n_members")
    )
    return members.join(sizes, "community_id").select(
        "user_id", "community_id", "n_members"
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the current ratings: every user has at least five movies and every movie five raters.

    This subset is dense enough to train a recommender. ``n_movies`` and ``n_raters`` are counted within the core.
    """
    ratings = current_ratings(read_table(spark, data_dir, "ratings")).drop("rated_at")
    return compute_dense_core(ratings, min_movies=5, min_raters=5)


def community_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the connected components as text, one sorted member list per line."""
    folder = OutputFolder(spark, output)
    report = folder.write_table(
        "community_report", community_lines(_load_group_members(spark, data_dir))
    )
    folder.write_text("community_report.txt", report, ["community_id"])
    return report


def community_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connected component's size, mean rating and most rated genre.

    All valid ratings by the component's members count, including repeat ratings.
    """
    ratings = filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    return group_profiles(
        _load_group_members(spark, data_dir),
        ratings,
        read_table(spark, data_dir, "movies"),
        "community_id",
    )


def shortest_path_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the shortest-path DAG rooted at each connected component's highest-degree user.

    An edge is included if it leads one hop farther from the root. ``n_parents`` is the in-degree of the edge's child
    vertex in the DAG.
    """
    graph = _load_graph(spark, data_dir)
    dag_edges = paths.shortest_path_arcs(graph, paths.find_hubs(graph))
    return dag_edges.toDF("root_id", "parent_id", "child_id", "depth", "n_parents")


def vertex_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, count the other users at each shortest-path distance.

    The distribution indicates the user's centrality and the diameter of their component.
    """
    return paths.distance_profile(_load_graph(spark, data_dir)).toDF(
        "user_id", "depth", "n_users"
    )


def path_count_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard edge betweenness: the fraction of shortest paths through an edge, summed over all user pairs."""
    credits = betweenness.compute_edge_credit(_load_graph(spark, data_dir), "paths")
    return credits.select(
        *EDGE_KEYS, betweenness.undirected_betweenness("paths").alias("betweenness")
    )


def user_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's betweenness centrality: their share of the shortest paths between all other users."""
    scores = betweenness.vertex_betweenness(_load_graph(spark, data_dir))
    return scores.toDF("user_id", "community_id", "degree", "betweenness")


def articulation_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users who are articulation points of their connected component.

    Removing such a user splits the component into ``n_parts`` parts, with ``n_cut_off`` users outside the largest.
    """
    points = biconnected.find_articulation_points(_load_graph(spark, data_dir))
    return points.toDF("user_id", "community_id", "n_parts", "n_cut_off")


def sampled_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate standard betweenness from at most 64 sampled roots per connected component.

    The estimate is unbiased, and exact for components of up to 64 users. Its cost depends only on the number of edges,
    so it scales to a giant component.
    """
    return betweenness.estimate_betweenness(_load_graph(spark, data_dir), max_roots=64)


def top_bridge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges that would be cut first in each connected component.

    These are all edges tied for the component's highest equal-share betweenness. ``overall_top`` flags the highest in
    the whole graph.
    """
    scored_edges = betweenness.score_edges(_load_graph(spark, data_dir))
    return communities.get_top_edges(scored_edges).withColumnRenamed(
        "component", "community_id"
    )


def components_after_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the components and degrees after removing all high-betweenness edges at once.

    An edge is removed if its equal-share betweenness exceeds 6.185. Users who lose all edges become singletons.
    """
    components = communities.cut_edges_above(
        betweenness.score_edges(_load_graph(spark, data_dir))
    )
    return components.toDF("user_id", "community_id", "degree_before", "degree_after")


def cut_modularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining edges and modularity at each betweenness threshold, to help choose a pruning threshold."""
    return communities.modularity_curve(
        betweenness.score_edges(_load_graph(spark, data_dir))
    )


def best_modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each connected component at the betweenness threshold that maximizes standard modularity.

    Every threshold is evaluated, including removing no edges. Ties are broken by the fewest removed edges.
    """
    best_partition = communities.cut_at_best_modularity(
        betweenness.score_edges(_load_graph(spark, data_dir), "paths")
    )
    return best_partition.toDF("user_id", "component_id", "community_id")


def recomputed_cut_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's outcome after three rounds of cuts, recomputing betweenness before each round.

    Each round removes the highest-betweenness edges of every current component. ``cut_round`` is null for edges that
    are never removed.
    """
    return communities.cut_and_rescore(
        _load_edges(spark, data_dir), n_cuts=3
    ).withColumnRenamed("cut", "cut_round")


def partition_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of partitioning the graph by each of component, gender, age and occupation.

    A modularity near 0 means the groups contain no more edges than expected by chance. Users with a null value form a
    separate group.
    """
    graph = _load_graph(spark, data_dir)
    viewers = read_table(spark, data_dir, "viewers").withColumnRenamed(
        "user_id", "vertex"
    )
    membership = graph.vertices.drop("degree").join(viewers, "vertex", "left")
    return modularity(
        graph.edges, membership, ["component", "gender", "age", "occupation"]
    )


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_rating_edges(read_table(spark, data_dir, "ratings"))


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of(_load_edges(spark, data_dir))


def _load_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_groups(read_table(spark, data_dir, "ratings"))
