"""Exceptions with actionable messages for the operator."""


class MissingInputError(FileNotFoundError):
    """Raised when a job's input folder, file or table does not exist."""


class ReconciliationError(RuntimeError):
    """Raised when a job's output rows do not reconcile with its input rows."""


class MalformedInputError(ValueError):
    """Raised when a malformed delivery is rejected in full. No data has been modified."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""
