"""Undirected graph algorithms: connected components, shortest paths, betweenness and community detection."""
