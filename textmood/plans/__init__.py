"""Analyses, per-report runs and whole-flow jobs over a folder of tables."""
