"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.catalog import all_queries
from creditloom.plans.end_to_end import run_layers
from creditloom.plans.features.cleaning import screen_outliers
from creditloom.plans.features.encoding import assemble_features
from creditloom.plans.features.tables import (
    build_lean_silver,
    encode_applications,
    fit_application_encoder,
    prepare_analysis,
)
from creditloom.plans.ingest.bronze import land_files
from creditloom.plans.ingest.deliveries import quarantine_lines, read_by_name
from creditloom.plans.ingest.history import build_history
from creditloom.plans.ingest.layers import reconcile_layers
from creditloom.plans.ingest.silver import build_silver
from creditloom.plans.ingest.updates import (
    read_loan_book,
    start_loan_book,
    update_loan_book,
)
from creditloom.plans.sampling.splits import build_training_sets
from creditloom.plans.scoring.batch import (
    backtest_versions,
    explain_forms,
    score_forms,
    score_loans,
)
from creditloom.plans.training.comparisons import compare_families
from creditloom.plans.training.production import (
    describe_model,
    register_model,
    train_form_model,
    train_model,
)
from creditloom.plans.training.promotion import retrain_model
from creditloom.plans.training.selection import run_study
from creditloom.plans.training.tuned_forest import tune_model
from creditloom.session import build_session
from creditloom.sources.csv_files import read_loan_files
from creditloom.streaming.intake import decode_stream, validate_stream
from creditloom.streaming.monitoring import track_features, track_hours
from creditloom.streaming.publishing import (
    archive_topic,
    publish_loans,
    replay_messages,
)
from creditloom.streaming.recovery import reconcile_stream, rehearse_restart
from creditloom.streaming.score_log import track_ensemble, track_metrics
from creditloom.streaming.scoring import (
    score_stream,
    score_stream_by_version,
    track_verdicts,
)
from creditloom.streaming.uploads import ingest_uploads


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run one of the named queries on the tables of a data folder."""
    return all_queries()[name](spark, data_dir)


JOBS = (
    query,
    run_layers,
    land_files,
    read_loan_files,
    read_by_name,
    quarantine_lines,
    build_history,
    build_silver,
    build_lean_silver,
    reconcile_layers,
    start_loan_book,
    update_loan_book,
    read_loan_book,
    screen_outliers,
    prepare_analysis,
    assemble_features,
    build_training_sets,
    fit_application_encoder,
    encode_applications,
    train_model,
    train_form_model,
    describe_model,
    register_model,
    retrain_model,
    tune_model,
    backtest_versions,
    compare_families,
    run_study,
    score_loans,
    score_forms,
    explain_forms,
    publish_loans,
    replay_messages,
    archive_topic,
    ingest_uploads,
    decode_stream,
    validate_stream,
    score_stream,
    score_stream_by_version,
    track_verdicts,
    track_hours,
    track_features,
    track_ensemble,
    track_metrics,
    reconcile_stream,
    rehearse_restart,
)

# Help text for each option, shared across jobs.
OPTION_HELP = {
    "applications": "table of applications entered in the form",
    "book": "location of the loan book, which has one row per loan",
    "bronze": "location of the bronze layer",
    "bronze_format": "'landed' if land-files wrote bronze (default), 'csv' for plain files",
    "checkpoint": "where the stream keeps its progress; use the same one on every run",
    "data_dir": "folder that holds the input tables as NAME.parquet",
    "encoder": "location of the saved means, deviations and vocabularies",
    "every": "keep running with this interval, such as '1 minute'; by default, stop when caught up",
    "files": "the delivered files",
    "line_end": "the text that ends a line; by default any of LF, CR LF and CR",
    "loans": "location of the loan history",
    "location": "a CSV file or a folder of them",
    "max_depth": "the depths of tree to try",
    "max_rows": "search or rank features on a stratified sample of this size; by default on all",
    "message_log": "table of stored application messages",
    "model": "location of the saved model",
    "name": "one of the names that the queries command lists",
    "num_trees": "the numbers of trees to try",
    "output": "where the job's tables go, in place of earlier ones",
    "promote_to": "folder of versions that gets the winner; by default the one that was read",
    "quarantine": "where the rejected lines go, in place of earlier ones",
    "rank_error": "by what share of the rows a median may be off; 0 makes it exact",
    "root": "folder under which all stages keep their outputs",
    "saved_models": "table of saved model versions",
    "silver": "location of the silver layer",
    "sink": "where a stream keeps its tables or, when publishing, the topic",
    "source": "what to read: a location, or for messages also kafka://servers/topic",
    "source_format": "'lines' for a Parquet table of lines (default), 'csv' for files",
    "stage": "run only this one of bronze, silver, model and verdicts",
    "topic": "the application topic: kafka://servers/topic, or a folder",
    "updates": "table of new and corrected loans",
}

# argparse settings for non-string options.
OPTION_TYPES = {
    "max_depth": {"type": int, "nargs": "+"},
    "max_rows": {"type": int},
    "num_trees": {"type": int, "nargs": "+"},
    "rank_error": {"type": float},
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_job_subcommand(subparsers: argparse.Action, job: Callable) -> None:
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=_get_docstring_summary(job).replace("%", "%%"),
        description=inspect.getdoc(job).replace("``", ""),
    )
    subparser.set_defaults(job=job, save_to=None)
    signature = inspect.signature(job)
    for parameter in list(signature.parameters.values())[1:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=parameter.default,
            choices=(
                list(all_queries())
                if job is query and parameter.name == "name"
                else None
            ),
            metavar=parameter.name.upper(),
            help=OPTION_HELP[parameter.name],
            **OPTION_TYPES.get(parameter.name, {}),
        )
    if signature.return_annotation is DataFrame:
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet location"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "creditloom", description="Loan-default analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        job=None
    )
    for job in JOBS:
        _add_job_subcommand(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to", None)
    if job is None:
        for name, function in all_queries().items():
            print(f"{name:30} {_get_docstring_summary(function)}")
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    result = job(build_session(f"creditloom {job.__name__}"), **options)
    if save_to:
        result.write.parquet(save_to)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=60)
