"""General-purpose DataFrame transformations.

Vector-level operators share three column names: ``id`` uniquely identifies a row, ``label`` is the
class and ``features`` is an ``array<double>``. Other columns are passed through. Operators that
accept ``by`` group by those columns and process each group independently.
"""
