"""Models built on listens and events. Training and inference run as distributed Spark jobs."""
