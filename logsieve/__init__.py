"""logsieve: validate, clean, report on and merge application logs with Spark."""

__version__ = "0.1.0"
