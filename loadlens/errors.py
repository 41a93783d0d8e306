"""Exceptions that callers of the jobs may want to handle separately."""


class MissingInputError(FileNotFoundError):
    """Raised when a required table, registry or model is missing."""


class ContractViolationError(ValueError):
    """Raised when data lacks a required column or exceeds a null threshold of its target table."""


class TooManyColumnsError(ContractViolationError):
    """Raised when the number of measures or columns exceeds the job's per-table limit."""
