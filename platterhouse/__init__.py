"""A Spark warehouse for food outlets listed on delivery platforms."""

__version__ = "0.1.0"
