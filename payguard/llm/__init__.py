"""Operators for preparing language-model training text.

Each module holds one operator: a function from DataFrame to DataFrame with
its own parameters. `jobs` applies them to whole tables.
"""
