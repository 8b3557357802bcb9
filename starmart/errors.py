"""Exceptions raised by the library. Each carries a self-contained, single-line message."""


class StarmartError(Exception):
    """Base class for all Starmart errors."""


class ConstraintError(StarmartError, ValueError):
    """Rows violate a constraint and the load cannot continue."""


class LoadOrderError(StarmartError, ValueError):
    """The load date is earlier than that of a load already applied to the warehouse."""


class GrainError(StarmartError, ValueError):
    """A load would mix fact grains: one row per order line, and one per line and payment."""


class MissingTableError(StarmartError, KeyError):
    """The requested table does not exist in the store."""


class ConcurrentWriteError(StarmartError, RuntimeError):
    """Another writer has committed since the store was opened."""


class LostCheckpointError(StarmartError, RuntimeError):
    """A stream's checkpoint is missing, so batch ids would restart at 0 and new rows be skipped."""


class CatalogConflictError(StarmartError, RuntimeError):
    """The catalog already has a table with this name that was not registered by this library."""
