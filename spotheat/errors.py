"""User-facing exceptions and warnings."""


class JobError(RuntimeError):
    """A job cannot continue. The message is intended for the user running it."""


class SchemaError(JobError):
    """An input is missing a declared column or has a column type mismatch."""


class ConstraintError(JobError):
    """Rows violate a not-null, key or foreign-key constraint, so nothing was written."""


class NoActiveLocations(JobError):
    """There are no active locations to load forecasts for."""


class ChecksFailed(JobError):
    """Data quality checks failed. Their results have already been saved."""


class ConcurrentUpdate(JobError):
    """A concurrent job committed to the same table first. This job is safe to retry."""


class RunsTakenOver(JobError):
    """Another load claimed runs leased by this load, so this load's changes to them were not published."""


class DataWarning(UserWarning):
    """A result is valid, but comes with a caveat about the underlying data."""
