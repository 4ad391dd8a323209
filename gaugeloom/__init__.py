"""Predictive maintenance for industrial sensor streams, built on Spark."""
