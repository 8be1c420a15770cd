"""Exception types that callers may want to handle separately."""


class KeyloomError(Exception):
    """Base class for all errors that this library raises about data or stored tables."""


class NoDataFound(KeyloomError):
    """A single-row lookup returned no rows."""


class TooManyRows(KeyloomError):
    """A single-row lookup returned multiple rows."""


class ChangeRefused(KeyloomError):
    """A job in strict mode encountered a change that fails its validation rule."""

    def __init__(self, code: int, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code
        self.message = message


class UnknownTable(KeyloomError):
    """The table does not exist in the warehouse."""


class ConcurrentCommit(KeyloomError):
    """Another writer committed to the warehouse while a transaction was open."""


class SourceChanged(KeyloomError):
    """A source file was rewritten after a stream treated it as complete."""
