"""Exceptions that abort a job before it publishes anything."""


class MissingDataError(FileNotFoundError):
    """A required table, folder or set of landed files is missing."""


class SchemaError(ValueError):
    """A table definition is invalid, or a DataFrame's schema does not match it."""


class DataQualityError(ValueError):
    """Rows violate an enforced data quality rule."""
