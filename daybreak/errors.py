"""Exceptions raised when a job's input or output is invalid."""


class SourceError(ValueError):
    """A source table is missing, is unreadable or lacks a required column."""


class QualityError(ValueError):
    """One or more data quality checks failed. The message lists every failed check."""


class ConvergenceError(RuntimeError):
    """Model training stopped before converging."""
