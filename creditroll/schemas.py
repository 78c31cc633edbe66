"""Schemas and shared string constants for the catalog's inputs and stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# String constants: the dumps' missing-value marker, the null value in text files, the delimiter for
# concatenated external ids and the subtotal row label.
MISSING = "\\N"
NULL_TEXT = "NA"
ID_SEPARATOR = " || "
SUMMARY = "Summary"

PROFESSION = "knownForProfession"

# Profile category flags, in report column order.
FLAGS = ("anyAdult", "anyTV", "anyGame", "anyShort", "anyFilm", "anyVideo")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _fields(StringType(), *names)


_CHANGE_METADATA_FIELDS = (
    _fields(LongType(), "change_id")
    + _fields(TimestampType(), "changed_at", "received_at")
    + _string_fields("change_type")
)
_YEAR_RANGE_FIELDS = _fields(IntegerType(), "minReleaseYear", "maxReleaseYear")

NAMES = StructType(
    _string_fields(
        "nconst",
        "primaryName",
        "birthYear",
        "deathYear",
        "primaryProfession",
        "knownForTitles",
    )
)
TITLES = StructType(
    _string_fields(
        "tconst",
        "titleType",
        "primaryTitle",
        "originalTitle",
        "isAdult",
        "startYear",
        "endYear",
        "runtimeMinutes",
        "genres",
    )
)
# The subset of dump columns retained in the stored tables.
CORE_NAMES = StructType(
    _string_fields("nconst", "primaryName", "primaryProfession", "knownForTitles")
)
CORE_TITLES = StructType(_string_fields("tconst", "titleType", "startYear", "isAdult"))
CROSSWALK = StructType(_string_fields("imdb", "QID"))
DUMP_LINES = StructType(
    _string_fields("file_name")
    + _fields(LongType(), "line_no")
    + _string_fields("line_text")
)
NAME_CHANGES = StructType(_CHANGE_METADATA_FIELDS + NAMES.fields)
TITLE_CHANGES = StructType(_CHANGE_METADATA_FIELDS + TITLES.fields)

TYPED_TITLES = StructType(
    _string_fields("tconst", "iType") + _fields(IntegerType(), "iYear", "isAdult")
)
LINKED_TITLES = StructType(TYPED_TITLES.fields + _string_fields("QID"))
LINKED_PEOPLE = StructType(CORE_NAMES.fields + _string_fields("QID"))
PERSON_IDS = StructType(_string_fields("nconst", "QID"))
PROFESSIONS = StructType(_string_fields("nconst", "QID", PROFESSION))
CREDITS = StructType(_string_fields("nconst") + LINKED_TITLES.fields)
PERSON_ROLLUP = StructType(
    _string_fields("nconst") + _fields(LongType(), "content") + _YEAR_RANGE_FIELDS
)
PROFILES = StructType(
    PERSON_ROLLUP.fields
    + _fields(BooleanType(), *FLAGS)
    + _string_fields("iYears", "QID")
)
REPORT = StructType(
    _string_fields(PROFESSION, "content")
    + _fields(LongType(), "people", "credits", "in_wikidata")
    + _YEAR_RANGE_FIELDS
    + _fields(LongType(), *FLAGS)
)
