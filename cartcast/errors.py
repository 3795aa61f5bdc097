"""Exceptions for expected job failures."""


class CartcastError(Exception):
    """Base class for all expected job failures."""


class MissingColumnsError(CartcastError):
    """An input is missing columns required by its schema."""


class InvalidDataError(CartcastError):
    """An input is empty, has an invalid name, or has invalid rows that cannot be quarantined."""


class ModelError(CartcastError):
    """A model is missing or incomplete, or cannot be fitted on the given rows."""


class PublishError(CartcastError):
    """An output failed verification or would have overwritten an existing output."""
