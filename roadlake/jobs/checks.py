"""Row count reconciliation, used by jobs to detect lost or duplicated rows."""


class CountMismatch(RuntimeError):
    """Raised when row counts that should match differ."""


def require_equal_counts(**counts: int) -> None:
    """Raise ``CountMismatch``, listing every count, unless all counts are equal."""
    if len(set(counts.values())) > 1:
        raise CountMismatch(
            ", ".join(f"{name} = {count}" for name, count in counts.items())
        )
