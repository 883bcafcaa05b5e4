"""Ingest, clean, profile, query and incrementally load tables with Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``plans`` the batch jobs for each domain and ``streaming`` their streaming counterparts.
"""

__version__ = "0.1.0"
