"""Composed jobs: each module builds named datasets from the operators."""
