"""Source schemas and readers for the raw inputs of the warehouse."""

from starmart.sources.tables import read_source, SOURCE_SCHEMAS

__all__ = ["read_source", "SOURCE_SCHEMAS"]
