"""Next-item recommendation from transaction logs on Apache Spark."""

__version__ = "0.1.0"
