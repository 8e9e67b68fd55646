"""Custom exceptions raised by the library."""


class StintworksError(Exception):
    """Base class for errors with a user-facing message."""


class StoreError(StintworksError):
    """Raised when a store or one of its tables is missing or unreadable."""


class RequestError(StintworksError, ValueError):
    """Raised when a request refers to something that does not exist or has an invalid value."""
