"""Results of small test tables in a form that can be compared."""

from __future__ import annotations


def rows(df, order=None):
    """Collected rows as sorted tuples, for order-free comparison."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
