"""aerostar: Spark jobs for an aviation delay lake, its star-schema warehouse and country marts."""

__version__ = "0.1.0"
