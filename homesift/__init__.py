"""Profile, clean and analyse scraped property listings with Apache Spark."""

from homesift.errors import DataError
from homesift.rules import DEFAULT_RULES, Box, Range, Rules

__all__ = ["DEFAULT_RULES", "Box", "DataError", "Range", "Rules"]
