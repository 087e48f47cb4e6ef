"""Payment business logic as DataFrame transformations. None of them modifies a table."""
