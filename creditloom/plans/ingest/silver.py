"""The silver layer: typed loans with imputed, encoded and standardized features.

A silver commit contains the ``loans`` table along with the ``scaling`` and ``vocabulary`` used to
produce it, so that training and serving can apply identical transformations. One-hot vectors are
stored in sparse format, so row size doesn't grow with the vocabulary.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.vectors import one_hot
from creditloom.operators.reshape import with_columns_evaluated_once
from creditloom.operators.scaling import Standardizer
from creditloom.operators.uploads import get_accepted_lines, get_rejected_lines
from creditloom.operators.vocabulary import Vocabulary, category_indexes
from creditloom.plans.ingest.bronze import land_files, parse_bronze
from creditloom.schema import (
    CATEGORICALS,
    LABEL,
    MEAN_FILLED_NUMERICS,
    NUMERICS,
    REQUIRED_NUMERICS,
)
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import table_path
from creditloom.workspace import new_folder


def write_silver(
    commit: Commit, loans_df: DataFrame, categoricals: Sequence[str] = CATEGORICALS
) -> None:
    """Fit the feature transformations and write the loans with all derived columns.

    ``loans_df`` must have a ``record_id`` column.
    """
    standardizer = Standardizer.fit(loans_df, NUMERICS, keep_integers=True)
    imputed_columns = dict(zip(NUMERICS, standardizer.filled()))
    dtypes = dict(loans_df.dtypes)
    derived_columns = {
        f"{name}_filled": imputed_columns[name].cast(dtypes[name])
        for name in MEAN_FILLED_NUMERICS
    }
    derived_columns |= {
        "features": F.array(*imputed_columns.values()),
        "scaled_features": standardizer.vector(),
    }
    # Use a separate projection: with the categoricals, the generated code is too large for the JIT.
    silver_df = with_columns_evaluated_once(loans_df, derived_columns)
    if categoricals:
        vocabulary = Vocabulary.fit(loans_df, categoricals)
        silver_df = vocabulary.with_one_hot(silver_df, "record_id", sparse=True)
        commit.write(vocabulary=vocabulary.to_frame())
    commit.write(scaling=standardizer.to_frame(loans_df.sparkSession), loans=silver_df)


def build_silver(
    spark: SparkSession, bronze: str, silver: str, bronze_format: str = "landed"
) -> Commit:
    """Rebuild silver from the CSV files in bronze, quarantining invalid lines.

    ``record_id`` is a hash of the file name and line number, so a loan's train/test assignment
    stays stable as new files arrive.
    """
    parsed_df, source_commit = parse_bronze(
        spark, bronze, bronze_format, REQUIRED_NUMERICS + CATEGORICALS
    )
    loans_df = get_accepted_lines(parsed_df).withColumn(
        "record_id", F.xxhash64("file_name", "line_no")
    )
    with Store(spark, silver).commit(source_commit) as commit:
        commit.write(quarantine=get_rejected_lines(parsed_df))
        write_silver(commit, loans_df)
    return commit


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files, build silver from them and return each loan's features."""
    bronze_path = new_folder(spark, "bronze")
    land_files(spark, table_path(data_dir, "loan_csv_lines"), bronze_path)
    silver_commit = build_silver(spark, bronze_path, new_folder(spark, "silver"))
    vector_sizes = Vocabulary.from_frame(
        silver_commit.read("vocabulary"), CATEGORICALS
    ).slots
    return silver_commit.read("loans").select(
        "loan_id",
        LABEL,
        category_indexes(CATEGORICALS),
        F.concat(
            *(one_hot(f"{name}_index", size) for name, size in vector_sizes.items())
        ).alias("one_hot"),
        "features",
        "scaled_features",
    )
