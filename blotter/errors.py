"""Exceptions for invalid input or configuration."""


class BlotterError(Exception):
    """Base class for this library's custom exceptions."""


class HeaderCollisionError(BlotterError, ValueError):
    """Two columns of one extract map to the same standard name."""


class InputChangedError(BlotterError):
    """An input has changed and is incompatible with the results stored by an earlier run."""


class ModelFitError(BlotterError, ValueError):
    """The training data is insufficient to fit a model."""


class SettingsError(BlotterError, ValueError):
    """A setting is outside its valid range."""


class StageInputError(BlotterError):
    """A stage was started although its input is missing or unfinished."""


class StorageError(BlotterError):
    """Shared storage is not configured, or a write to it failed."""
