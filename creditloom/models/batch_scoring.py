"""Batch scoring with multiple models, without building a feature vector per row."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from creditloom.functions.batches import coalesce_batches
from creditloom.models.binning import Encoding
from creditloom.models.large_logistic import Coefficients
from creditloom.models.large_trees import GrownTrees, weighted_sum
from creditloom.models.tree_nodes import Rows, Splits

ArrayModel = Coefficients | GrownTrees

# With smaller batches, per-operation overhead dominates tree evaluation time.
_ROWS_PER_BATCH = 60_000


def _bin_features(
    encoding: Encoding, splits: Splits, features: list[np.ndarray]
) -> Rows:
    thresholds = [
        splits.threshold[splits.slot == slot] for slot in range(len(encoding.scales))
    ]
    return Rows(splits, encoding.codes(thresholds, features, encoding))


def _to_probabilities(model: GrownTrees, raw_scores: np.ndarray) -> np.ndarray:
    return (
        1 - 1 / (1 + np.exp(2 * raw_scores))
        if model.is_boosted
        else raw_scores / len(model.trees)
    )


def _to_record_batch(columns: tuple[pa.Array, ...] | pa.Array) -> pa.RecordBatch:
    """Convert UDF input to a record batch. Spark passes a single column without a tuple."""
    arrays = columns if isinstance(columns, tuple) else (columns,)
    return pa.record_batch({str(i): array for i, array in enumerate(arrays)})


def batch_probabilities(
    encoding: Encoding,
    models: Mapping[str, ArrayModel],
    input_columns: Iterable[Column | str],
) -> dict[str, Column]:
    """Return a probability-of-default column per model, for models fitted on the same rows.

    ``input_columns`` supplies the encoding's ``columns``, which are binned once for all trees.
    """
    tree_models = {
        name: model for name, model in models.items() if isinstance(model, GrownTrees)
    }
    splits = next((model.splits for model in tree_models.values()), None)

    def score_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        tree_paths = {name: model.ways() for name, model in tree_models.items()}
        for table in coalesce_batches(map(_to_record_batch, batches), _ROWS_PER_BATCH):
            features = encoding.lines(table.columns)
            binned_rows = (
                _bin_features(encoding, splits, features) if tree_models else None
            )
            probabilities = [
                (
                    _to_probabilities(
                        model, weighted_sum(tree_paths[name], binned_rows)
                    )
                    if name in tree_models
                    else model.probabilities(encoding.slots(features, encoding))
                )
                for name, model in models.items()
            ]
            yield pa.StructArray.from_arrays(probabilities, list(models))

    output_schema = StructType([StructField(name, DoubleType()) for name in models])
    scores = F.arrow_udf(score_batches, output_schema)(*input_columns)
    return {name: scores[name] for name in models}
