"""A star-schema warehouse for hourly weather-station reports, built from Spark DataFrame jobs."""

__version__ = "0.1.0"
