"""Tests for the aftercast library."""
