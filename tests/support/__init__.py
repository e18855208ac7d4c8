"""Shared test helpers: table builders, reference implementations of the jobs, and result comparison."""
