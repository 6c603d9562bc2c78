"""Job-advert analytics over a stream of short public posts, built on PySpark."""

__version__ = "0.2.0"
