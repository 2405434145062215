"""Features derived from a loan's numeric fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numbers import finite_or_null

MAX_CREDIT_SCORE = 850.0


def credit_ratios() -> dict[str, Column]:
    """Return debt-to-income, loan-to-income and the credit score as a fraction of the maximum."""
    return {
        "dti": finite_or_null("dti_ratio"),
        "pti": F.try_divide("loan_amount", "income"),
        "credit_utilization": F.col("credit_score") / MAX_CREDIT_SCORE,
    }


def log_amounts(
    columns: tuple[str, ...] = ("income", "loan_amount")
) -> dict[str, Column]:
    """Return ``log_<column>`` as ln(1 + x) to compress long-tailed amounts; null for x <= -1."""
    return {f"log_{name}": F.log1p(finite_or_null(name)) for name in columns}
