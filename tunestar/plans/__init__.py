"""Whole jobs: warehouse writes, layouts and the runnable entry points."""
