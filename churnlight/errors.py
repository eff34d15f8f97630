"""User-facing pipeline exceptions."""


class ChurnlightError(Exception):
    """Base class for all churnlight exceptions."""


class ConfigError(ChurnlightError):
    """A setting is unknown, missing or out of range."""


class FeatureError(ChurnlightError):
    """A feature list is incompatible with the table it is applied to."""


class ModelMismatchError(ChurnlightError):
    """A saved model does not match its encoded columns."""


class TrainingError(ChurnlightError):
    """A model cannot be trained on the given data."""


class MissingOutputError(ChurnlightError):
    """A stage requires an upstream output that has not been written."""


class ArchiveExistsError(ChurnlightError):
    """A run with the same score name and timestamp is already archived."""
