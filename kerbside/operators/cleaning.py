"""Split a raw fact table into valid rows and two quarantine sets, and reconcile the row counts.

Each row is assigned to the first population that matches:

1. ``null_dropped``: a required column is null. These rows are neither cast nor deduplicated.
2. ``nan_dropped``: a required column is NaN. These rows are counted but not stored.
3. The negative population: the amount is below zero.
4. The valid population.

The last two are deduplicated. Code columns are cast only after deduplication, so two rows that
differ only in a passenger count of 1.2 versus 1.7 are both kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide, when

from kerbside.functions.numbers import cast_fails, strict_cast, sum_as_long
from kerbside.functions.predicates import any_nan, any_null, any_of

POPULATION_COLUMN = "population"
COPIES_COLUMN = "copies"
NULL_DROPPED = "null_dropped"
NAN_DROPPED = "nan_dropped"


@dataclass(frozen=True)
class CleaningRules:
    """Validation and cleaning rules for one table.

    Attributes:
        required: columns that must be neither null nor NaN.
        amount: the required column whose sign separates valid rows from negative ones.
        int_codes: columns that are cast to int in the two cleaned populations.
        lineage: columns that record a row's source. They are excluded from the deduplication key
            and dropped from the populations.
        valid_name, negative_name: names of the two cleaned populations.
    """

    required: tuple[str, ...]
    amount: str
    int_codes: tuple[str, ...] = ()
    lineage: tuple[str, ...] = ()
    valid_name: str = "valid"
    negative_name: str = "negative"

    def __post_init__(self) -> None:
        if self.amount not in self.required:
            raise ValueError(
                f"the amount column {self.amount!r} must be a required column"
            )

    @property
    def population_names(self) -> tuple[str, str, str]:
        """Names of the stored populations, in write order."""
        return self.valid_name, NULL_DROPPED, self.negative_name


def record_columns(df: DataFrame, rules: CleaningRules) -> list[str]:
    """Return the deduplication key: all columns except the lineage columns."""
    return [name for name in df.columns if name not in rules.lineage]


def is_complete(df: DataFrame, rules: CleaningRules) -> Column:
    """True where no required column is null or NaN."""
    return ~any_null(rules.required) & ~any_nan(df, rules.required)


def is_valid(df: DataFrame, rules: CleaningRules) -> Column:
    """True for complete rows with an amount of zero or more."""
    return is_complete(df, rules) & (col(rules.amount) >= 0)


def is_negative(df: DataFrame, rules: CleaningRules) -> Column:
    """True for complete rows with an amount below zero."""
    return is_complete(df, rules) & (col(rules.amount) < 0)


def classify_population(df: DataFrame, rules: CleaningRules) -> Column:
    """Return an expression for the name of the population each row belongs to."""
    return (
        when(any_null(rules.required), NULL_DROPPED)
        .when(any_nan(df, rules.required), NAN_DROPPED)
        .when(col(rules.amount) < 0, rules.negative_name)
        .otherwise(rules.valid_name)
    )


def get_null_rows(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return rows with a null in a required column, preserving duplicates and raw types."""
    return raw_df.filter(any_null(rules.required)).drop(*rules.lineage)


def deduplicate_records(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Drop lineage columns and deduplicate. Null equals null, NaN equals NaN and -0.0 equals 0.0.

    Each task deduplicates locally before the shuffle, so a record with millions of duplicates
    shuffles only one row per task.
    """
    return df.drop(*rules.lineage).distinct()


def get_complete_records(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the deduplicated valid and negative records, with raw types."""
    return deduplicate_records(raw_df.filter(is_complete(raw_df, rules)), rules)


def get_valid_records(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the deduplicated valid records, with raw types."""
    return deduplicate_records(raw_df.filter(is_valid(raw_df, rules)), rules)


def get_negative_records(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the deduplicated negative records, with raw types."""
    return deduplicate_records(raw_df.filter(is_negative(raw_df, rules)), rules)


def has_uncastable_code(rules: CleaningRules) -> Column:
    """True where a code is NaN, infinite or outside the int range. Null codes are allowed."""
    return any_of(cast_fails(name, "int") for name in rules.int_codes)


def cast_codes(df: DataFrame, rules: CleaningRules, strict: bool = True) -> DataFrame:
    """Truncate code columns to int. Uncastable values raise if ``strict``, else become null."""
    return df.withColumns(
        {
            name: strict_cast(name, "int") if strict else col(name).try_cast("int")
            for name in rules.int_codes
        }
    )


def count_record_copies(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return one row per distinct record, with its ``population`` and number of ``copies``.

    The reconciliation counts, the quality gate and both cleaned populations all derive from this
    result, so a job that caches or stages it shuffles its input only once.
    """
    counts_df = raw_df.groupBy(*record_columns(raw_df, rules)).agg(
        count("*").alias(COPIES_COLUMN)
    )
    return counts_df.withColumn(
        POPULATION_COLUMN, classify_population(counts_df, rules)
    )


def get_cleaned_population(
    counts_df: DataFrame, rules: CleaningRules, name: str
) -> DataFrame:
    """Select the valid or negative population from the record counts and cast its code columns."""
    df = counts_df.filter(col(POPULATION_COLUMN) == name).drop(
        POPULATION_COLUMN, COPIES_COLUMN
    )
    return cast_codes(df, rules)


def split_populations(
    raw_df: DataFrame, counts_df: DataFrame, rules: CleaningRules
) -> dict[str, DataFrame]:
    """Return the three stored populations, keyed by name.

    The null rows come from a second, filtered scan of the input. Exploding ``counts_df`` by
    ``copies`` instead would cause skew, as one task would generate every duplicate of a row.
    """
    return {
        name: (
            get_null_rows(raw_df, rules)
            if name == NULL_DROPPED
            else get_cleaned_population(counts_df, rules, name)
        )
        for name in rules.population_names
    }


def reconciliation_aggregates(rules: CleaningRules) -> list[Column]:
    """Return aggregates over the record counts: ``input_rows`` and five counts that sum to it."""
    population = col(POPULATION_COLUMN)
    copies = col(COPIES_COLUMN)
    is_cleaned = population.isin(rules.valid_name, rules.negative_name)
    return [
        sum_as_long(copies).alias("input_rows"),
        sum_as_long(copies, where=population == NULL_DROPPED).alias(NULL_DROPPED),
        sum_as_long(copies, where=population == NAN_DROPPED).alias(NAN_DROPPED),
        sum_as_long(copies - 1, where=is_cleaned).alias("duplicates_removed"),
        count_if(population == rules.negative_name).alias(rules.negative_name),
        count_if(population == rules.valid_name).alias(rules.valid_name),
    ]


def negative_rate(rules: CleaningRules) -> Column:
    """Compute negative / (negative + valid) from the reconciliation counts; null if both are 0."""
    negative_count = col(rules.negative_name)
    return try_divide(negative_count, negative_count + col(rules.valid_name))
