"""Exceptions that jobs raise with user-facing error messages."""


class AircastError(Exception):
    """Base class for all aircast errors."""


class MissingTableError(AircastError):
    """A required table does not exist or was not completely written."""


class MissingModelError(AircastError):
    """The model registry is missing or empty, or does not contain the requested name or version."""


class InvalidDataError(AircastError):
    """The input is invalid: strict validation failed, a column is missing, or there is no training data."""


class ConcurrentWriteError(AircastError):
    """A concurrent writer committed the same version first."""
