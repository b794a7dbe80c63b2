"""tapline: a PySpark engine that turns a bar chain's raw till files, API sale batches, stock counts
and menu API responses into a validated, incrementally loaded star schema and the reports built on it.
"""

__version__ = "0.1.0"
