"""Readers for feed inputs and the warehouse tables."""
