"""Reader for silver tables written externally as plain Parquet, without a fitted scaler."""

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import all_finite
from creditloom.operators.moments import Moments, column_moments
from creditloom.operators.ordering import with_rank
from creditloom.operators.scaling import ColumnScale, Standardizer
from creditloom.schema import LABEL, NUMERICS, WIRE_NAMES


def read_plain_silver(
    spark: SparkSession, location: str
) -> tuple[DataFrame, Standardizer]:
    """Read loans from plain Parquet into the ``build_silver`` schema and infer their scaler.

    The input must have the loan id and label, under their internal or wire names, and two vectors
    or arrays of the nine numeric features: ``features`` and ``scaled_features``. Rows with missing
    or non-finite features are dropped. ``record_id`` is derived from row content, not row order.
    """
    renames = {WIRE_NAMES[name]: name for name in ("loan_id", LABEL)}
    df = spark.read.parquet(str(location)).withColumnsRenamed(renames)
    raw, scaled = (
        _validate_numeric_vector(df, name) for name in ("features", "scaled_features")
    )
    arrays_df = df.select("loan_id", LABEL, raw, scaled)
    # Only duplicate rows tie, so their ids are interchangeable; the row index reduces skew.
    indexed_df = arrays_df.withColumn("_position", F.col("_metadata.row_index"))
    ranked_df = with_rank(
        indexed_df, [F.xxhash64(*arrays_df.columns), "_position"], "record_id"
    )

    columns = {name: F.col("features")[index] for index, name in enumerate(NUMERICS)}
    columns |= {
        f"_{name}": F.col("scaled_features")[index]
        for index, name in enumerate(NUMERICS)
    }
    loans_df = ranked_df.withColumns(columns).filter(all_finite(columns))
    moments = column_moments(loans_df, list(columns))
    scales = [
        _infer_column_scale(name, moments[name], moments[f"_{name}"])
        for name in NUMERICS
    ]
    silver_df = loans_df.select(
        "record_id", "loan_id", LABEL, *NUMERICS, "scaled_features"
    )
    return silver_df, Standardizer(scales, moments[NUMERICS[0]].rows)


def _validate_numeric_vector(df: DataFrame, name: str) -> Column:
    is_vector = isinstance(df.schema[name].dataType, VectorUDT)
    values = (
        vector_to_array(F.col(name)) if is_vector else F.col(name).cast("array<double>")
    )
    size_error = F.raise_error(f"{name} must hold the nine numerics, in column order.")
    validated = F.when(F.size(values) == len(NUMERICS), values).otherwise(size_error)
    return F.when(F.isnotnull(name), validated).alias(name)


def _infer_column_scale(name: str, raw: Moments, scaled: Moments) -> ColumnScale:
    """Recover the linear map from raw to scaled values, even if it was fitted on other rows."""
    raw_mean = raw.mean or 0.0
    stddev = raw.stddev / scaled.stddev if scaled.stddev else 0.0
    return ColumnScale(name, raw_mean, raw_mean - stddev * (scaled.mean or 0.0), stddev)
