"""A star-schema warehouse for a film-diary site, built on PySpark."""

__version__ = "0.1.0"
