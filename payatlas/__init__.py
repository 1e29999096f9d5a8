"""Job-market pay and cost-of-living analytics on PySpark."""

__version__ = "0.1.0"
