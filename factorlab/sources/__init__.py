"""Readers and validators for the inputs of the factor jobs."""
