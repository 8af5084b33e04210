"""A Bronze, Silver and Gold data lake for trending-video charts, built on PySpark."""

__version__ = "0.1.0"
