"""Tests that compare the graph queries with pure-Python reference implementations."""

from collections import defaultdict

from tests.compare import assert_same_rows
from tests.frames import parametrize_query


def get_neighbours(db, condition="true"):
    neighbours = defaultdict(set)
    edges = db.sql(f"SELECT user_id, movie_id FROM fact_rating WHERE {condition}")
    for user, movie in edges.fetchall():
        neighbours["user", user].add(("movie", movie))
        neighbours["movie", movie].add(("user", user))
    return neighbours


@parametrize_query("movie_pagerank")
def test_pagerank_matches_power_iteration(result, db):
    graph = get_neighbours(db, "rating BETWEEN 4 AND 5")
    scores = {node: 1 / len(graph) for node in graph}
    for _ in range(20):
        scores = {
            node: 0.15 / len(graph)
            + 0.85 * sum(scores[n] / len(graph[n]) for n in graph[node])
            for node in graph
        }
    expected = [
        (node[1], len(graph[node]), scores[node])
        for node in graph
        if node[0] == "movie"
    ]
    assert_same_rows(result, expected)


@parametrize_query("rating_graph_components")
def test_connected_components_match_breadth_first_search(result, db):
    graph, expected = get_neighbours(db), []
    unvisited = set(graph)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in graph[node]
            } - component
            component = component | frontier
        unvisited -= component
        movie_ids = [
            node_id for node_type, node_id in component if node_type == "movie"
        ]
        summary = min(movie_ids), len(component) - len(movie_ids), len(movie_ids)
        expected += [(*node, *summary) for node in component]
    assert_same_rows(result, expected)


@parametrize_query("rating_graph_core")
def test_k_core_matches_iterative_pruning(result, db):
    graph = get_neighbours(db, "rating BETWEEN 0 AND 5")
    core = set(graph)
    while low_degree_nodes := {node for node in core if len(graph[node] & core) < 10}:
        core -= low_degree_nodes
    assert_same_rows(
        result, [(*node, len(graph[node] & core), len(graph[node])) for node in core]
    )
