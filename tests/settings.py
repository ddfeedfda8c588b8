"""Temporarily override Spark session settings."""

from contextlib import contextmanager

# Disable AQE partition coalescing so small shuffles keep multiple partitions, like large ones.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def changed_settings(spark, settings):
    """Apply ``settings`` within the context and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
