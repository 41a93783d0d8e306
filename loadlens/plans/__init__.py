"""Batch jobs. Each composes operators into a plan, validates the result and writes it to a lake."""
