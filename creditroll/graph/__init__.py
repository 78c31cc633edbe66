"""Algorithms on the bipartite graph of people and their listed titles. Popular titles are not expanded into pairs."""
