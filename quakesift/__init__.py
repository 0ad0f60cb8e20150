"""Profile, prepare and classify earthquake building surveys on Spark."""

__version__ = "0.1.0"
