"""Operators that filter and count observed store visits and analyse publisher coverage."""
