"""Feature engineering and models built on MLlib.

Training rows with identical features are first aggregated into one weighted row. The catalog is read once, and
the solver iterates over a table that scales with the number of distinct feature combinations rather than games.
"""
