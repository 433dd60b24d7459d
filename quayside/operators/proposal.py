"""Infer a schema for an extract whose columns are all strings."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions.parsing import parse_text
from quayside.functions.strings import is_not_blank
from quayside.names import columns
from quayside.plans.schema import Schema
from quayside.plans.types import INTEGER_BITS

# Candidate types in order of preference, and integer types from narrowest to widest.
CANDIDATE_TYPES = Schema.of(
    int8="int8", float8="float8", bool="bool", date="date", timestamp="timestamp"
)
INTEGER_TYPES = Schema.of(int2="int2", int4="int4", int8="int8")


class TypeProposal(NamedTuple):
    """The inferred type of a column.

    ``misfit_rows`` counts the non-blank values that loading as ``proposed_type`` would reject.
    """

    column_name: str
    filled_rows: int
    proposed_type: str
    misfit_rows: int


def propose_types(
    df: DataFrame, col_names: Sequence[str], min_valid_percent: int = 95
) -> list[TypeProposal]:
    """Infer a type for each string column.

    Picks the first candidate type that parses at least ``min_valid_percent`` of the non-blank
    values. Every value is parsed with the same rules as a load, in a single scan that produces
    one row per column.
    """
    text = F.col("text")
    parsed_df = df.unpivot([], columns(col_names), "name", "text").withColumns(
        {
            candidate.name: parse_text(text, candidate.data_type)
            for candidate in CANDIDATE_TYPES
        }
    )
    profiles = parsed_df.groupBy("name").agg(
        F.count_if(is_not_blank(text)).alias("filled"),
        F.max(F.octet_length(text)).alias("width"),
        F.min("int8").alias("least"),
        F.max("int8").alias("greatest"),
        *(F.count(name).alias(name) for name in CANDIDATE_TYPES.names),
    )
    profiles_by_name = {profile.name: profile for profile in profiles.collect()}
    return [
        _propose_column_type(name, profiles_by_name.get(name), min_valid_percent)
        for name in col_names
    ]


def build_proposed_schema(proposals: Sequence[TypeProposal]) -> Schema:
    return Schema.of(
        **{proposal.column_name: proposal.proposed_type for proposal in proposals}
    )


def _propose_column_type(
    name: str, profile: Row | None, min_valid_percent: int
) -> TypeProposal:
    if profile is None or not profile.filled:
        return TypeProposal(name, 0, "text", 0)
    for candidate in CANDIDATE_TYPES.names:
        if 100 * profile[candidate] >= min_valid_percent * profile.filled:
            proposed_type = (
                _get_narrowest_integer_type(profile)
                if candidate == "int8"
                else candidate
            )
            return TypeProposal(
                name, profile.filled, proposed_type, profile.filled - profile[candidate]
            )
    return TypeProposal(name, profile.filled, f"varchar({profile.width})", 0)


def _get_narrowest_integer_type(profile: Row) -> str:
    required_bits = max(profile.greatest, ~profile.least).bit_length() + 1
    return next(
        int_type.name
        for int_type in INTEGER_TYPES
        if required_bits <= INTEGER_BITS[int_type.data_type]
    )
