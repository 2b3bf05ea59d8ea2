"""Exceptions raised by tillstar jobs."""


class ValidationError(ValueError):
    """Raised when input cannot be loaded because its headers or rows fail validation."""


class IntegrityError(ValidationError):
    """Raised when a duplicate or unmapped key would make a join duplicate or drop sales rows."""


class UnknownNameError(ValueError):
    """Raised when a report references an unknown measure or attribute."""


class PublicationError(RuntimeError):
    """Raised when a published table is missing or a concurrent run published first."""
