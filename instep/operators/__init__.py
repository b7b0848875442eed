"""Table operators: transforms, merges, deletes and reports."""
