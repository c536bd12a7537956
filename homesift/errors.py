"""Errors raised by the library."""


class DataError(ValueError):
    """Raised when input data or written output violates an expectation that a job depends on."""
