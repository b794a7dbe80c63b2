"""Reusable DataFrame operators: cleaning, validation, surrogate keys, insert-if-absent and more."""
