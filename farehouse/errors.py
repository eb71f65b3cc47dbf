"""Exceptions for job failures that the user can act on."""


class FarehouseError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class SetupError(FarehouseError):
    """A required table, secret or setting is missing or invalid."""


class DataError(FarehouseError):
    """The data violates an invariant that downstream steps rely on."""


class WriteConflict(Exception):
    """A concurrent job modified the table first. Nothing was committed, so it is safe to retry."""
