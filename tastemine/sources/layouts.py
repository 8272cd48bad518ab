"""Record layouts for the delimited input files.

Lines are split on every separator, left to right, with no quoting or trimming. Spark's CSV reader is more
permissive (it accepts signs, spaces and exponents in numbers), so each layout validates whole lines with a single
regex. A malformed line never fails a job; it is reported with its line number.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = "[0-9]{1,18}"
DECIMAL_PATTERN = rf"-?{INTEGER_PATTERN}(?:\.{INTEGER_PATTERN})?"
INTEGER_RATING_PATTERN = "[1-5]"
# A decimal from 0.5 to 5, validated as text so that 5.000000000000000001 is rejected even though it parses to 5.0.
DECIMAL_RATING_PATTERN = rf"0{{0,17}}(?:[1-4](?:\.{INTEGER_PATTERN})?|5(?:\.0{{1,18}})?|0\.[5-9][0-9]{{0,17}})"


@dataclass(frozen=True)
class Field:
    """A field of a delimited line. Without a ``pattern`` it is free text, which may be empty only if ``optional``."""

    name: str
    data_type: str = "string"
    pattern: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class RecordLayout:
    """The schema of a delimited file. With ``open_ended``, extra trailing fields are allowed and ignored."""

    separator: str
    fields: tuple[Field, ...]
    open_ended: bool = False

    def is_well_formed(self) -> Column:
        """Return whether the ``line`` column matches this layout."""
        separator = re.escape(self.separator)
        fields_pattern = separator.join(
            f"(?:{self._pattern_of(field)})" for field in self.fields
        )
        end_pattern = rf"(?:{separator}|\z)" if self.open_ended else r"\z"
        return F.col("line").rlike(rf"\A{fields_pattern}{end_pattern}")

    def status(self, header: str | None = None) -> Column:
        """Classify the ``line`` column as ``header``, ``blank``, ``ok`` or ``malformed``, checked in that order."""
        return (
            F.when(F.col("line") == F.lit(header), "header")
            .when(F.col("line") == "", "blank")
            .when(self.is_well_formed(), "ok")
            .otherwise("malformed")
        )

    def pieces(self) -> Column:
        """Split the ``line`` column into an array of raw field strings."""
        return F.split("line", re.escape(self.separator), len(self.fields) + 1)

    def records(self, lines: DataFrame) -> DataFrame:
        """Return the well-formed lines with their fields parsed into typed columns."""
        return self._with_fields(lines.filter(self.is_well_formed()), self.pieces())

    def classify(self, lines: DataFrame, header: str | None = None) -> DataFrame:
        """Return every line with its ``status`` and typed fields, which are null unless the status is ``ok``."""
        classified_df = lines.withColumn("status", self.status(header))
        return self._with_fields(
            classified_df, F.when(F.col("status") == "ok", self.pieces())
        )

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return the lines that fail validation, unchanged, with their ``status``."""
        return lines.filter(~self.is_well_formed()).withColumn("status", self.status())

    def _pattern_of(self, field: Field) -> str:
        if field.pattern:
            return field.pattern
        first_char = re.escape(self.separator[0])
        separator = re.escape(self.separator)
        return f"(?:[^{first_char}]++|(?!{separator}){first_char})" + (
            "*+" if field.optional else "++"
        )

    def _with_fields(self, lines: DataFrame, raw_fields: Column) -> DataFrame:
        # Wrapping the split in a generator (explode) stops each downstream filter from re-evaluating it.
        split_df = lines.withColumn("pieces", F.explode(F.array(raw_fields)))
        typed_cols = {
            field.name: F.col("pieces")[i].cast(field.data_type)
            for i, field in enumerate(self.fields)
        }
        return split_df.withColumns(typed_cols).drop("pieces")


_USER_ID = Field("user_id", "bigint", INTEGER_PATTERN)
_MOVIE_ID = Field("movie_id", "bigint", INTEGER_PATTERN)

RATINGS_DAT = RecordLayout(
    "::",
    (
        _USER_ID,
        _MOVIE_ID,
        Field("rating", "int", INTEGER_RATING_PATTERN),
        Field("rated_at", "bigint", INTEGER_PATTERN),
    ),
)
USERS_DAT = RecordLayout(
    "::",
    (
        _USER_ID,
        Field("gender", pattern="[MF]"),
        Field("age", optional=True),
        Field("occupation", optional=True),
        Field("zip", optional=True),
    ),
)
MOVIES_DAT = RecordLayout(
    "::", (_MOVIE_ID, Field("heading", optional=True), Field("genres"))
)
RATINGS_CSV = RecordLayout(
    ",",
    (_USER_ID, _MOVIE_ID, Field("rating", "double", DECIMAL_RATING_PATTERN)),
    open_ended=True,
)
TEST_PAIRS_CSV = RecordLayout(",", (_USER_ID, _MOVIE_ID), open_ended=True)


def get_feature_columns(dimensions: int = 4) -> list[str]:
    """Return the names of a point's feature columns."""
    return [f"f{axis}" for axis in range(dimensions)]


def build_points_layout(dimensions: int = 4) -> RecordLayout:
    """Build the layout for labelled points: ``dimensions`` decimal features followed by a label."""
    feature_fields = (
        Field(name, "double", DECIMAL_PATTERN)
        for name in get_feature_columns(dimensions)
    )
    return RecordLayout(",", (*feature_fields, Field("label")), open_ended=True)
