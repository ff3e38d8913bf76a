"""Composed plans: the layered pipeline and the jobs that store its tables."""
