"""Tests for the corpus operators. All texts, keys and passwords are synthetic."""
