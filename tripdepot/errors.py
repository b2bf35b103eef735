"""Library exceptions, and a helper that summarizes Spark and JVM errors for status reports."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)


class TableNotFound(LookupError):
    """Raised when a table is read before any job has created it."""

    def __str__(self) -> str:
        return f"There is no table at {self.args[0]}. Run the load first."


class TableChanged(RuntimeError):
    """Raised when a write is not committed because another writer modified the table meanwhile."""

    def __str__(self) -> str:
        return f"The table at {self.args[0]} changed during this write."


class StatementError(ValueError):
    """Raised when a user-supplied SQL statement cannot be parsed, resolved or executed."""


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, omitting any query plan or stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return next(iter(message.strip().splitlines()), type(error).__name__)
