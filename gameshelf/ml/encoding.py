"""Feature encoding: categorical indexing, one-hot encoding and standard scaling."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.lists import collection_literal
from gameshelf.operators.lookup import lookup_join
from gameshelf.operators.ordering import with_running_totals_and_lags
from gameshelf.sources.scratch import snapshot
from gameshelf.sources.sizes import get_table_size

WEIGHT_COLUMN = "weight"

_GRID_STEPS = 8


def to_weighted_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by ``columns`` and materialise the result, with each group's row count as ``weight``."""
    return snapshot(df.groupBy(*columns).agg(F.count("*").alias(WEIGHT_COLUMN)))


def weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of ``value``, weighted by the ``weight`` column."""
    return F.sum(value * F.col(WEIGHT_COLUMN)) / F.sum(WEIGHT_COLUMN)


def require_non_empty(train_df: DataFrame) -> DataFrame:
    """Return the training data unchanged, or raise ``ValueError`` if it is empty."""
    if train_df.isEmpty():
        raise ValueError("there are no usable rows to train on")
    return train_df


@dataclass(frozen=True)
class Dictionary:
    """Maps a column's values to zero-based indices by descending frequency, breaking ties by code point.

    The ordering matches MLlib's ``StringIndexer``, but the mapping stays in a DataFrame, so dirty data with
    arbitrarily high cardinality does not have to fit in a single process's memory.
    """

    column: str
    table: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "Dictionary":
        """Count and index a column's non-null values."""
        counts_df = (
            df.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count("*").alias("occurrences"))
        )
        return cls.from_counts(counts_df, column)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, column: str) -> "Dictionary":
        """Build a dictionary from values and their ``occurrences``, adding ``index`` and keeping other columns."""
        ranked_df = with_running_totals_and_lags(
            counts_df, [], [-F.col("occurrences"), column], totals={"index": F.lit(1)}
        )
        table = snapshot(ranked_df.withColumn("index", F.col("index").cast("int")))
        return cls(column, table, get_table_size(table).rows)

    @property
    def slots(self) -> int:
        """The number of one-hot slots. The least frequent category is dropped and encoded as all zeros."""
        return max(self.size - 1, 0)

    def slot(self, index: Column) -> Column:
        """Return the one-hot slot for an index, or null for the dropped category."""
        return F.when(index < self.slots, index)

    def require_choice(self) -> None:
        """Raise ``ValueError`` if the column has a single category and so cannot be one-hot encoded."""
        if self.size == 1:
            raise ValueError(
                f"cannot make indicators from column '{self.column}': it has a single value"
            )

    def with_index(
        self, df: DataFrame, output_col: str, *extra_cols: Column
    ) -> DataFrame:
        """Add the category index as ``output_col`` (null if unseen), plus ``extra_cols`` from the dictionary table."""
        lookup_df = self.table.select(
            self.column, F.col("index").alias(output_col), *extra_cols
        )
        return lookup_join(df, lookup_df, [self.column]).select(
            *df.columns, *lookup_df.columns[1:]
        )

    def with_indicators(
        self, df: DataFrame, index_col: str, output_col: str
    ) -> DataFrame:
        """One-hot encode an index column as a sparse vector. Unseen values are encoded as all zeros."""
        vector_size = max(self.slots, 1)
        position = F.coalesce(self.slot(F.col(index_col)), F.lit(vector_size)).cast(
            "double"
        )
        # Declare the cardinality in the metadata so the encoder does not have to scan the data.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": vector_size + 1}}
        annotated_df = df.select("*", position.alias("_position", metadata=metadata))
        return (
            OneHotEncoder(inputCol="_position", outputCol=output_col)
            .fit(annotated_df)
            .transform(annotated_df)
            .drop("_position")
        )


@dataclass(frozen=True)
class Scale:
    """A column's mean and sample standard deviation. Each is None if there are too few values to compute it."""

    mean: float | None
    deviation: float | None

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "Scale":
        """Compute the mean and standard deviation of a column's non-null values."""
        return cls(*df.agg(F.avg(column), F.stddev_samp(column)).first())

    @classmethod
    def fit_collapsed(cls, weighted_df: DataFrame, column: str) -> "Scale":
        """Compute the statistics from ``to_weighted_rows`` output, treating ``weight`` as a frequency weight."""
        value = F.col(column)
        weight = F.col(WEIGHT_COLUMN)
        # The mean of a constant column must be exact for its standard deviation to be exactly zero.
        mean = weighted_df.agg(
            F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
                weighted_mean(value)
            )
        ).first()[0]
        variance = F.try_divide(
            F.sum(weight * F.pow(value - F.lit(mean), 2)), F.sum(weight) - 1
        )
        return cls(mean, weighted_df.agg(F.sqrt(variance)).first()[0])

    def apply(self, value: Column, centre: bool = False) -> Column:
        """Divide ``value`` by the standard deviation, first subtracting the mean if ``centre`` is set.

        If the standard deviation is zero or undefined, every non-null value maps to 0.
        """
        if not self.deviation or math.isnan(self.deviation):
            return F.when(value.isNotNull(), 0.0)
        return (value - self.mean if centre else value) / self.deviation


def assemble_vector(
    df: DataFrame, input_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Concatenate the numeric and vector ``input_cols`` into a new vector column."""
    return VectorAssembler(
        inputCols=list(input_cols), outputCol=output_col, handleInvalid="keep"
    ).transform(df)


def for_fitting(encoded_df: DataFrame) -> DataFrame:
    """Materialise ``label``, ``weight`` and ``features`` to avoid recomputing the vectors on each training pass."""
    return snapshot(encoded_df.select("label", WEIGHT_COLUMN, "features"))


def token_weights(tokens: Column, weights: Mapping[str, float]) -> Column:
    """Map each token in an array to its weight, or to null if it has none."""
    weight_map = collection_literal(dict(weights), "map<string,double>")
    return F.transform(tokens, lambda token: F.try_element_at(weight_map, token))


def signed_log(value: Column) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, which compresses heavy tails while preserving order."""
    return F.signum(value) * F.log1p(F.abs(value.cast("double")))


def snap_to_log_grid(value: Column) -> Column:
    """Quantise a value to a fixed logarithmic grid with points about 13% apart. Zero maps to zero."""
    rounded_log = F.rint(signed_log(value) * _GRID_STEPS) / _GRID_STEPS
    return F.signum(rounded_log) * F.expm1(F.abs(rounded_log))
