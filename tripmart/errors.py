"""Custom exceptions raised by tripmart jobs."""

from collections.abc import Sequence


class TripmartError(Exception):
    """Base exception for expected job failures. The message gives the reason."""


class SchemaError(TripmartError):
    """A table is missing required columns or has the wrong column types."""


class QualityError(TripmartError):
    """Data failed a quality gate. ``failures`` holds one message per failed check."""

    def __init__(self, gate_name: str, failures: Sequence[str]):
        self.failures = list(failures)
        super().__init__("\n  ".join([f"{gate_name} failed:", *failures]))
