"""Blotter: Spark jobs that clean, aggregate, model and map crime counts by state, district and year.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources`` the
readers and writers, and ``plans`` and ``streaming`` the jobs that compose them.
"""

__version__ = "0.1.0"
