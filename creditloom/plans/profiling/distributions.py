"""Medians of the numeric loan columns, and correlations between features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.credit import credit_ratios, log_amounts
from creditloom.operators.correlation import Correlations
from creditloom.operators.medians import approx_median_table, exact_median_table
from creditloom.schema import LABEL, NUMERICS
from creditloom.sources.tables import read_table, create_small_df

RATIOS_AND_TERM = ("dti", "pti", "loan_term", "credit_utilization")


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians (1% rank error) for cheap imputation and outlier detection."""
    return approx_median_table(read_table(spark, data_dir, "loans"), NUMERICS)


def exact_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact lower median of each numeric column for all, repaid and defaulted loans."""
    group_filters = {
        "all": F.lit(True),
        "repaid": F.col(LABEL) == 0,
        "defaulted": F.col(LABEL) == 1,
    }
    medians_df = exact_median_table(
        read_table(spark, data_dir, "loans"), NUMERICS, group_filters
    )
    return medians_df.withColumnRenamed("group_name", "loan_group")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations of the credit ratios and loan term, over loans with all four."""
    loans_df = read_table(spark, data_dir, "loans").withColumns(credit_ratios())
    return Correlations.of(loans_df, RATIOS_AND_TERM).to_frame(spark)


def prune_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw and derived numeric features correlated beyond 0.85 with an earlier feature."""
    loans_df = read_table(spark, data_dir, "loans").withColumns(
        credit_ratios() | log_amounts()
    )
    candidates = (
        *NUMERICS,
        "pti",
        "credit_utilization",
        "log_income",
        "log_loan_amount",
    )
    correlations = Correlations.of(loans_df, candidates)
    redundant_with = dict.fromkeys(candidates) | correlations.redundant()
    return create_small_df(
        spark,
        [
            (
                name,
                other_name is not None,
                other_name,
                correlations.values.get((name, other_name)),
            )
            for name, other_name in redundant_with.items()
        ],
        "feature_name string, dropped boolean, redundant_with string, correlation double",
    )
