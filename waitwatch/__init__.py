"""Track published processing times with Spark: catalog, collect, store, report."""

__version__ = "0.1.0"
