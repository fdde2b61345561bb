"""Relational building blocks that Spark lacks as one call: exact medians, row mutations and
versioned-table reads."""
