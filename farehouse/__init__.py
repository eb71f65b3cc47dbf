"""A PySpark lake and warehouse for the fare data of a multi-operator transport network."""

__version__ = "0.1.0"
