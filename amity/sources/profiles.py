"""Ten-field profile text lines and the current profile of each user.

Form: ``id,first_name,last_name,street,city,state,zip,country,login,birth_date``
with no quoting. A line is valid only if it splits on commas into exactly
ten fields and field 0, trimmed of white space, is an id text. Jobs read
fields 0 (id), 1 (name), 3 (street), 4 (city), 5 (state) and 9 (birth date);
text fields are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.text import is_blank, parse_id, parse_mdy_date
from amity.sources.tables import PROFILE_LINES, numbered_text_lines, text_lines

# Names of the ten comma-separated fields, in file order.
PROFILE_FIELDS = [
    "user_id", "name", "field_2", "street", "city",
    "state", "field_6", "field_7", "field_8", "dob",
]

def read_profile_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of profile lines with its declared schema."""
    return spark.read.schema(PROFILE_LINES).parquet(path)


def read_profile_text(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read profile text files into ``line_id, file_name, line_no,
    loaded_at, line`` rows (see ``numbered_text_lines``).

    ``loaded_at`` is the file's modification time, so later delta files win
    when profiles are merged. Without ``numbered`` the files are read once and
    ``line_no`` only orders the lines (see ``text_lines``), which is all that
    merging needs.
    """
    return numbered_text_lines(spark, path) if numbered else text_lines(spark, path)


def _parts():
    return F.split(F.col("line"), ",", -1)


def parse_profiles(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed rows, one per valid line; repeated users are all kept.

    Headers and lines with nine or eleven fields are dropped. ``dob`` is null
    unless field 9 is month/day/four-digit year naming a real day.
    Carries every column of ``lines`` except ``line``. With ``strict`` the
    job fails on any non-blank line that is not a valid profile.
    """
    parts = _parts()
    if strict:
        valid = is_blank("line") | ((F.size(parts) == 10) & parse_id(F.get(parts, 0)).isNotNull())
        lines = lines.where(
            F.when(valid, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed profile line: "), F.col("line")))
            )
        )
    keep = [c for c in lines.columns if c != "line"]
    typed = lines.select(
        *keep,
        F.size(parts).alias("_n"),
        parse_id(F.get(parts, 0)).alias("user_id"),
        *[F.get(parts, i).alias(PROFILE_FIELDS[i]) for i in range(1, 9)],
        parse_mdy_date(F.get(parts, 9)).alias("dob"),
    )
    return typed.where((F.col("_n") == 10) & F.col("user_id").isNotNull()).drop("_n")


def profile_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not valid profiles, with the first reason that applies:
    ``blank``, ``field_count`` (other than ten fields) or ``bad_user``.
    Lines with an unreadable birth date are valid and absent."""
    parts = _parts()
    reason = (
        F.when(is_blank("line"), "blank")
        .when(F.size(parts) != 10, "field_count")
        .when(parse_id(F.get(parts, 0)).isNull(), "bad_user")
    )
    return lines.select("line_id", "file_name", "line_no", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def dedupe_profiles(profiles: DataFrame) -> DataFrame:
    """One current profile per user: the valid line last by ``loaded_at``,
    then ``file_name``, then ``line_no``, even when it is older in content.

    ``max`` of a struct led by the ordering keys is a combinable aggregate,
    so partial aggregation shrinks each user's lines before the shuffle.
    """
    latest = profiles.groupBy("user_id").agg(
        F.max(
            F.struct(
                "loaded_at", "file_name", "line_no", "name", "street", "city", "state", "dob"
            )
        ).alias("p")
    )
    return latest.select(
        "user_id",
        "p.name",
        "p.street",
        "p.city",
        "p.state",
        "p.dob",
        F.col("p.loaded_at").alias("updated_at"),
    )


def current_profiles(lines: DataFrame) -> DataFrame:
    """Parse profile lines and keep each user's current profile."""
    return dedupe_profiles(parse_profiles(lines))


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Users whose valid lines hold at least two distinct versions.

    A version is fields 1 to 8 and the parsed ``dob``, compared exactly.
    """
    version = F.struct(*PROFILE_FIELDS[1:])
    return (
        profiles.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(version).alias("n_versions"),
        )
        .where(F.col("n_versions") >= 2)
    )
