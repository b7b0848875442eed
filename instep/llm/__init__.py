"""Operators that turn synced text into training data for language models.

They extract, identify, score, deduplicate, decontaminate, format and mix documents. Nothing else
in instep imports this package, so it can be left out of an installation.
"""
