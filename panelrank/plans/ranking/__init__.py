"""Ranking from precomputed class probabilities: evaluation, weight search and submissions."""
