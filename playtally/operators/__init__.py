"""Skew-resistant operators that Spark lacks, which avoid sending a hot key to a single task."""
