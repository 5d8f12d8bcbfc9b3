"""Custom exceptions raised by jobs."""


class CheckFailed(RuntimeError):
    """Raised when a job's output fails reconciliation with its input or a data quality check."""
