"""Exceptions raised for expected job failures."""


class ShoplakeError(Exception):
    """Base class for shoplake errors."""


class SchemaError(ShoplakeError):
    """A column is missing or its type is incompatible with the declared type."""


class MissingTablesError(ShoplakeError):
    """Required input tables have not been delivered or built."""


class BuildError(ShoplakeError):
    """A table failed to build or failed a blocking test."""


class UnknownFeatureError(ShoplakeError):
    """The requested feature view or feature is not declared."""


class UnknownModelError(ShoplakeError):
    """No model is saved under the requested name and version."""
