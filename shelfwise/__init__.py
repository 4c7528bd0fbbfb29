"""Shop event analytics and product recommendations on PySpark."""

__version__ = "0.1.0"
