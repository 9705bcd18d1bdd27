"""Exceptions that callers can handle."""


class LabTallyError(Exception):
    """Base class for exceptions raised by this package."""


class SourceError(LabTallyError):
    """An input table is missing or does not match its declared schema."""


class PublishRefused(LabTallyError):
    """Publishing was aborted because it would corrupt the target. The target is unchanged."""
