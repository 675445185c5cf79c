"""DataFrame transformations, grouped by domain.

Each domain has a ``reports`` module whose functions load the sources and apply one operator to
them, and ``.sql`` files with the equivalent queries in plain SQL.
"""
