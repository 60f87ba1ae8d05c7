"""Restartable multi-stage pipelines that persist a table after each stage."""
