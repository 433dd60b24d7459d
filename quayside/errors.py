"""Public exceptions that callers can handle."""


class QuaysideError(Exception):
    """Base class for all Quayside exceptions."""


class DeclarationError(QuaysideError, ValueError):
    """A schema, key, layout or task is invalid. Nothing has been written."""


class MissingTableError(QuaysideError, LookupError):
    """A required table does not exist."""


class BatchError(QuaysideError):
    """A batch is empty or exceeds its task's reject threshold. The table is unchanged."""

    def __init__(self, message: str, records: int, rejected_rows: int):
        super().__init__(message)
        self.records = records
        self.rejected_rows = rejected_rows


class ConflictError(QuaysideError):
    """A concurrent write changed the table during a load. The load had no effect; retry is safe."""
