"""End-to-end pipeline: raw files, bronze, silver, model training and streaming predictions."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.ingest.bronze import land_files
from creditloom.plans.ingest.silver import build_silver
from creditloom.plans.training.production import train_model
from creditloom.sources import folders
from creditloom.sources.store import Store
from creditloom.sources.tables import table_path
from creditloom.streaming.scoring import PREDICTIONS, score_stream
from creditloom.workspace import new_folder

STAGES = ("bronze", "silver", "model", "verdicts")


def run_layers(
    spark: SparkSession,
    files: str,
    topic: str,
    root: str,
    stage: str | None = None,
    source_format: str = "lines",
) -> None:
    """Run all stages, or only ``stage``, writing each stage's output to ``<root>/<stage>``.

    The stages are bronze, silver, model and verdicts. Silver and the model track their lineage and
    are rebuilt only when their input changes, so an interrupted run resumes from the first
    incomplete stage, and a run without new input writes nothing.
    """
    if stage not in (None, *STAGES):
        raise ValueError(f"The stage is one of {', '.join(STAGES)}, not {stage!r}.")
    selected_stages = [stage] if stage else STAGES
    bronze_path, silver_path, model_path, predictions_path = (
        folders.join(root, name) for name in STAGES
    )

    def is_stale(target_path: str, source_path: str) -> bool:
        return not Store(spark, target_path).is_built_from(Store(spark, source_path))

    if "bronze" in selected_stages:
        land_files(spark, files, bronze_path, source_format)
    if "silver" in selected_stages and is_stale(silver_path, bronze_path):
        build_silver(spark, bronze_path, silver_path)
    if "model" in selected_stages and is_stale(model_path, silver_path):
        train_model(spark, silver_path, model_path)
    if "verdicts" in selected_stages:
        score_stream(
            spark, topic, model_path, predictions_path, folders.join(root, "checkpoint")
        )


def files_to_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the uploaded CSV files and return a prediction per parseable message."""
    root = new_folder(spark, "layers")
    input_path = table_path(data_dir, "loan_csv_lines")
    run_layers(spark, input_path, table_path(data_dir, "application_messages"), root)
    return PREDICTIONS.read(Store(spark, folders.join(root, "verdicts"))).drop(
        "produced_at"
    )
