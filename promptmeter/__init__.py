"""PySpark usage and token analytics for AI assistant logs and traces."""

__version__ = "0.1.0"
