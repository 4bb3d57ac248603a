"""Music listening analytics on PySpark: batch rankings, a live event path and serving views."""

__version__ = "0.1.0"
