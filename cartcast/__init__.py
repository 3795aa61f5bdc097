"""Purchase-propensity scoring, recommendation serving and monitoring as Spark jobs."""

__version__ = "0.1.0"
