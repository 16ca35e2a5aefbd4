"""Whole jobs: each reads raw tables from a folder and returns (or writes) its result."""
