"""Exceptions that fail a job. Row-level errors are reported in columns rather than raised."""


class TripLedgerError(Exception):
    """Base class of every error raised by this package."""


class InvalidArgument(TripLedgerError, ValueError):
    """A parameter is missing, malformed or out of range."""


class NotFound(TripLedgerError, LookupError):
    """The requested dataset, run, rule or store version does not exist."""


class Conflict(TripLedgerError):
    """The change conflicts with the stored state or with a concurrent write."""


class UnusableSource(TripLedgerError, ValueError):
    """An entire input is rejected because it lacks required columns or is not the expected file."""


class IntegrityError(TripLedgerError):
    """A consistency check failed, such as between a table and its restored copy."""
