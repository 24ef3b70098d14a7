"""Exceptions for expected job failures."""


class ChurnwellError(Exception):
    """Base class for all Churnwell exceptions."""


class ConfigurationError(ChurnwellError, ValueError):
    """A setting or argument is unrecognised or out of range."""


class SourceError(ChurnwellError):
    """A source is missing or cannot be read."""


class SchemaError(ChurnwellError, ValueError):
    """A required column is missing."""


class DataQualityError(ChurnwellError, ValueError):
    """Data failed a quality check that downstream processing depends on."""


class ModelError(ChurnwellError):
    """A model cannot be found, trained or promoted."""


class SizeLimitError(ChurnwellError):
    """A result that must be small, such as a list of column names, exceeds its size limit."""
