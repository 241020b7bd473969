"""Base exception for data and warehouse errors."""


class MartletError(Exception):
    """Raised when a job cannot continue. The message explains the cause to the user."""
