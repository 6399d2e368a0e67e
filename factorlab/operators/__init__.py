"""Relational building blocks of the factor jobs."""
