"""Range and allowed-value checks for input validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Limits = Mapping[str, tuple[float, float]]
Choices = Mapping[str, Sequence[str]]


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the names of the checks that evaluate to false or null, in the order given."""
    empty = F.array().cast("array<string>")
    return F.concat(
        *(
            F.when(check, empty).otherwise(F.array(F.lit(name)))
            for name, check in checks.items()
        )
    )


def violations(limits: Limits, choices: Choices | None = None) -> Column:
    """List the columns that are null, outside their inclusive limits or not an allowed value."""
    in_range = {
        name: F.col(name).between(low, high) for name, (low, high) in limits.items()
    }
    in_choices = {
        name: F.col(name).isin(*values) for name, values in (choices or {}).items()
    }
    return failed_checks(in_range | in_choices)
