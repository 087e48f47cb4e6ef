"""Storage layer: table definitions, the table store, topics, feeds and scratch space."""
