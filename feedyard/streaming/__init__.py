"""Structured Streaming forms of the loads: each arriving feed file is processed once."""
