"""Exceptions raised for expected job failures."""


class InputError(ValueError):
    """Raised when a required table, file, column or saved model is missing or invalid."""


class CheckFailed(RuntimeError):
    """Raised when a job's output fails a quality check and must not be published."""
