"""Data quality checks on job output."""


class OutputCheckError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def reconcile_row_counts(total: int, **counts: int) -> dict[str, int]:
    """Return the named row counts, or raise ``OutputCheckError`` if they do not sum to ``total``."""
    if sum(counts.values()) != total:
        raise OutputCheckError(
            f"the row counts {counts} do not add up to the {total} of the input"
        )
    return counts
