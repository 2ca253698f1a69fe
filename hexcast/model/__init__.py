"""Gradient-boosted regression trees: distributed training, a table-backed model registry, and scoring."""
