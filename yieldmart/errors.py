"""Exception types that callers may want to handle separately."""


class YieldmartError(Exception):
    """Base class for all library-specific errors."""


class MissingDatasetError(YieldmartError, FileNotFoundError):
    """Raised when a required input dataset does not exist."""


class SchemaMismatchError(YieldmartError, ValueError):
    """Raised when a dataset's columns do not match the declared schema."""


class UnknownKeyError(YieldmartError, LookupError):
    """Raised when no row matches a lookup key."""


class DataQualityError(YieldmartError, ValueError):
    """Raised when data violates a quality rule that the caller asked to enforce."""
