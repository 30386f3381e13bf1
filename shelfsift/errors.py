"""Error handling for best-effort steps, which report failures instead of raising them."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions raised by an action once Spark has exhausted its task retries.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def headline(error: Exception) -> str:
    """Return the first line of an error message, without the stack trace."""
    return (
        str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
        or type(error).__name__
    )
