"""Iterative algorithms on the bipartite user-movie rating graph."""
