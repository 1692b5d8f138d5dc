"""Relational building blocks of the marts and checks, as DataFrame transforms."""
