"""Spark jobs that turn weather observations into advice on when to visit a city."""
