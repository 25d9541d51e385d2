"""Exception types raised by the library."""


class FeedloomError(Exception):
    """Base class of every error raised by the library."""


class ConfigurationError(FeedloomError):
    """A registry or an option is invalid."""


class NameCollisionError(FeedloomError):
    """Two columns or two tables would be stored under the same name."""


class SizeLimitError(FeedloomError):
    """Metadata, such as a registry or a schema, exceeds its size limit."""


class ResourceUnavailableError(FeedloomError):
    """A database, catalog, directory or table is unavailable."""


class HistoryOverwriteError(FeedloomError):
    """A partial load would overwrite tables that hold the full history."""


class DependentViewsError(FeedloomError):
    """A load would change the schema of a table that has dependent views."""


class SyncError(FeedloomError):
    """A single-entity sync failed to store the entity."""


def describe(error: BaseException) -> str:
    """Return a one-line error summary for reports and logs."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
