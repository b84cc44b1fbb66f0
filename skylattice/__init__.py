"""Flight statistics, airport graph analytics and word counts as Spark jobs."""

__version__ = "0.1.0"
