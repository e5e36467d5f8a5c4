"""Custom exceptions raised by onemark jobs."""


class OnemarkError(Exception):
    """Base class for all onemark exceptions."""


class SchemaError(OnemarkError):
    """A required column is missing or has an incompatible type."""


class RepairError(OnemarkError):
    """A check of a repair failed, so nothing was published."""


class CommitConflict(OnemarkError):
    """Another run published a snapshot after this run had read its input."""


class UnstableSource(OnemarkError):
    """A source database kept changing while it was being copied."""
