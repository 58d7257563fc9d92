"""The Silver layer: typed, keyed tables, their quarantine and their revisions."""
