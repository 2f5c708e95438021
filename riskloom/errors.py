"""Exceptions that abort a job. All of them leave the store unchanged."""


class StudyError(Exception):
    """Base class for data and job-ordering errors, with a user-facing message."""


class MissingInputError(StudyError):
    """Required output from an upstream job is missing."""


class SettingsMismatchError(StudyError):
    """A job's settings differ from those of the run it is resuming or explaining."""


class RejectedRecordsError(StudyError):
    """Records were rejected while cleaning in strict mode."""


class IntegrityError(StudyError):
    """Written rows failed validation and were not committed."""


class ConflictError(StudyError):
    """A concurrent job modified a table that this job read or wrote. It is safe to retry."""
