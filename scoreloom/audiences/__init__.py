"""Audience analysis on top of the labels, scores and votes: sizing, affinities and campaigns."""
