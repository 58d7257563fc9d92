"""Exceptions raised when a job cannot publish. Previously published data is left unchanged."""


class PublishError(Exception):
    """A job could not publish its tables."""


class DeliveryRejectedError(PublishError):
    """The input deliveries failed validation and cannot be loaded."""


class RecordTooLongError(PublishError):
    """An input record exceeds the maximum value size that Spark can store."""


class ReloadInterruptedError(PublishError):
    """A reload was deliberately interrupted to test recovery."""


class RuleViolationError(PublishError):
    """A strict load found rows that violate a table's validation rules."""


class ConcurrentCommitError(PublishError):
    """Another writer committed to the warehouse first."""


class TableNotFoundError(PublishError):
    """A table that the job needs does not exist."""


class DatabaseError(PublishError):
    """The relational database rejected a connection or a SQL statement."""
