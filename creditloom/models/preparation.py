"""Preprocess raw columns into a model's feature vector.

The fitted pipeline uses only built-in MLlib stages, so a saved model loads in any Spark
application, with or without this library.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.cleaning import fill_categories
from creditloom.operators.moments import Moments, group_moments
from creditloom.operators.scaling import Standardizer
from creditloom.operators.vocabulary import count_categories
from creditloom.schema import CATEGORICALS, NUMERICS, UNKNOWN

FEATURES = "_features"

# Every category gets a slot and every task holds the whole model. Above this size (about a million
# values), training raises an error instead of truncating the vocabulary.
MAX_VOCABULARY_BYTES = 128 * 2**20


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns. ``drop_last`` omits the least frequent category's one-hot slot."""

    numerics: tuple[str, ...]
    categoricals: tuple[str, ...] = ()
    drop_last: bool = True

    @property
    def columns(self) -> tuple[str, ...]:
        """All column names, in feature vector order."""
        return self.numerics + self.categoricals

    def only(self, names: Collection[str]) -> "FeatureSet":
        """Return a feature set with only the named columns, preserving their order."""
        numerics = tuple(name for name in self.numerics if name in names)
        categoricals = tuple(name for name in self.categoricals if name in names)
        return FeatureSet(numerics, categoricals, self.drop_last)


# Features available in a loan application message.
NUMERIC_FEATURES = FeatureSet(NUMERICS)

# Credit ratios, loan term and demographics: all candidates for the analysis, and its default subset.
CANDIDATE_FEATURES = FeatureSet(
    ("dti", "pti", "credit_utilization", "loan_term"), CATEGORICALS
)
PROFILE_FEATURES = FeatureSet(("dti", "credit_utilization", "loan_term"), CATEGORICALS)


class OneHotSlot(NamedTuple):
    """A feature vector position that is 1 when a categorical column equals the given value."""

    column: str
    value: str


@dataclass(frozen=True)
class Summary:
    """Statistics needed to fit a ``Preparation``. Partial summaries can be merged with ``+``."""

    rows: int = 0
    moments: Mapping[str, Moments] = field(default_factory=dict)
    categories: Counter[OneHotSlot] = field(default_factory=Counter)

    @classmethod
    def of(cls, labelled_df: DataFrame, features: FeatureSet) -> "Summary":
        """Compute summary statistics over all rows."""
        return cls.by_part(labelled_df, features, F.lit(0)).get(0, cls())

    @classmethod
    def by_part(
        cls, labelled_df: DataFrame, features: FeatureSet, part: Column
    ) -> dict:
        """Summarize each of a small number of parts, such as folds, in two scans in total."""
        filled_df = fill_categories(
            labelled_df.withColumn("_part", part), features.categoricals
        )
        categories = defaultdict(Counter)
        if features.categoricals:
            counts = count_categories(filled_df, features.categoricals, by=["_part"])
            if counts.size_bytes > MAX_VOCABULARY_BYTES:
                raise ValueError(
                    f"{counts.rows} category counts are too many for a model. Clean or leave out "
                    f"the free text among {', '.join(features.categoricals)}."
                )
            for part_id, name, value, frequency in counts.frame.collect():
                categories[part_id][OneHotSlot(name, value)] = frequency
        return {
            part_id: cls(count, moments, categories[part_id])
            for part_id, (count, moments) in group_moments(
                filled_df, features.numerics, "_part"
            ).items()
        }

    def __add__(self, other: "Summary") -> "Summary":
        moments = {
            name: self.moments.get(name, Moments()) + m
            for name, m in other.moments.items()
        }
        return Summary(
            self.rows + other.rows, moments, self.categories + other.categories
        )


@dataclass(frozen=True)
class Preparation:
    """Imputes and standardizes numerics and one-hot encodes categoricals, without dropping rows."""

    pipeline: PipelineModel
    standardizer: Standardizer
    slot_sources: Sequence[str]
    slots: Sequence[OneHotSlot] = ()

    @classmethod
    def fit(cls, train_df: DataFrame, features: FeatureSet) -> "Preparation":
        """Learn means, standard deviations and vocabularies from the training data."""
        return cls.from_summary(Summary.of(train_df, features), features)

    @classmethod
    def from_summary(cls, summary: Summary, features: FeatureSet) -> "Preparation":
        """Build from a summary, ordering each column's slots by descending frequency, then value."""
        if not summary.rows:
            raise ValueError("There are no labelled rows to train on.")
        moments = {name: summary.moments[name] for name in features.numerics}
        scales = Standardizer.from_moments(moments).rounded().scales
        ranked = sorted(
            summary.categories, key=lambda slot: (-summary.categories[slot], slot)
        )
        slots = []
        for name in features.categoricals:
            column_slots = [slot for slot in ranked if slot.column == name]
            slots += column_slots[:-1] if features.drop_last else column_slots
        return cls.from_fitted(Standardizer(scales, summary.rows), slots)

    @classmethod
    def from_fitted(
        cls, standardizer: Standardizer, slots: Sequence[OneHotSlot] = ()
    ) -> "Preparation":
        """Build the pipeline stages from precomputed statistics."""
        derived = {
            f"_{scale.column}_scaled": scale.scaled_sql for scale in standardizer.scales
        }
        input_cols, encoders = list(derived), []
        if slots:
            # Counting a row's "column=value" tokens gives all its one-hot vectors in one stage.
            columns = dict.fromkeys(slot.column for slot in slots)
            tokens = (
                f"concat('{name}=', coalesce(`{name}`, '{UNKNOWN}'))"
                for name in columns
            )
            derived["_tokens"] = f"array({', '.join(tokens)})"
            vocabulary = [f"{slot.column}={slot.value}" for slot in slots]
            encoders.append(
                CountVectorizerModel.from_vocabulary(vocabulary, "_tokens", "_one_hot")
            )
            input_cols.append("_one_hot")
        select_list = ", ".join(f"{sql} AS `{name}`" for name, sql in derived.items())
        stages = [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            *encoders,
            VectorAssembler(inputCols=input_cols, outputCol=FEATURES),
        ]
        sources = [source.column for source in (*standardizer.scales, *slots)]
        return cls(PipelineModel(stages), standardizer, sources, slots)

    @property
    def fitted_rows(self) -> int:
        """The number of rows that the pipeline was fitted on."""
        return self.standardizer.fitted_rows

    @property
    def vocabularies(self) -> dict[str, list[str]]:
        """The one-hot encoded values of each categorical column, in slot order."""
        values = defaultdict(list)
        for slot in self.slots:
            values[slot.column].append(slot.value)
        return dict(values)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the vector column ``FEATURES``."""
        return self.pipeline.transform(df).select(*df.columns, FEATURES)

    def slots_of(self, column: str) -> Column:
        """Return the slice of ``FEATURES`` that encodes the given column, as an array."""
        count = self.slot_sources.count(column)
        start = self.slot_sources.index(column) if count else 0
        return F.slice(vector_to_array(F.col(FEATURES)), start + 1, count)
