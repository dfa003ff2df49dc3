"""Adjacency-list text: ``user<TAB>friend,friend,...``.

A line counts only if it splits on tabs into exactly two fields and its
first field, trimmed of white space, is an id text (ASCII digits); that is
the user. Each comma-separated entry of the second field that is an id text
and differs from the user is a friend. Other entries are ignored without
failing the job. Lines of one user in any file are merged, so the result is
a set of directed edges ``(src = user, dst = friend)``.

All parsing is per line (no shuffle); the only shuffle is the final
``distinct`` on ``(src, dst)``, whose hash spreads even a user listed by
most of the graph over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.text import is_blank, parse_id
from amity.sources.tables import ADJACENCY_LINES, numbered_text_lines, text_lines


def read_adjacency_text(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read adjacency-list text files into ``line_id, file_name, line_no,
    line`` rows (see ``numbered_text_lines``).

    ``path`` may be a file, a folder or a glob. Lines keep a trailing CR.
    Without ``numbered`` there is only the ``line``, which is all that the
    edges need, and the files are read once.
    """
    return numbered_text_lines(spark, path).drop("loaded_at") if numbered else text_lines(spark, path).select("line")


def read_adjacency_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of adjacency lines with its declared schema."""
    return spark.read.schema(ADJACENCY_LINES).parquet(path)


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def _user(line: Column) -> Column:
    """The user id of a line with exactly one tab, else null."""
    parts = _fields(line)
    return F.when(F.size(parts) == 2, parse_id(F.get(parts, 0)))


def _entries(line: Column) -> Column:
    return F.split(F.get(_fields(line), 1), ",", -1)


def adjacency_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """The clean set of directed edges ``src, dst`` of adjacency lines: those
    of ``listed_edges``, each once however many lines or files list it."""
    return listed_edges(lines, strict).distinct()


def listed_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """The directed edges ``src, dst`` of adjacency lines, as often as listed.

    ``lines`` needs a ``line`` column. Self-loops are dropped; one-way edges
    are kept.
    With ``strict`` the job fails on the first line with extra tab fields or
    a bad user, and on any entry that is not an id; blank and friendless
    lines are still skipped.
    """
    if strict:
        lines = lines.where(_strict_check(F.col("line")))
    users = lines.select(_user(F.col("line")).alias("src"), F.col("line")).where(
        F.col("src").isNotNull()
    )
    entries = users.select("src", F.explode(_entries(F.col("line"))).alias("entry"))
    return entries.select("src", parse_id(F.col("entry")).alias("dst")).where(
        F.col("dst").isNotNull() & (F.col("dst") != F.col("src"))
    )


def _strict_check(line: Column) -> Column:
    """True for lines acceptable in strict mode; raises on the others."""
    parts = _fields(line)
    friendless = (F.size(parts) == 1) | (F.length(F.btrim(F.get(parts, 1), F.lit(" \t\r\n"))) == 0)
    user_ok = parse_id(F.get(parts, 0)).isNotNull()
    entries_ok = F.forall(_entries(line), lambda e: parse_id(e).isNotNull())
    ok = is_blank(line) | (user_ok & ((F.size(parts) == 1) | ((F.size(parts) == 2) & (friendless | entries_ok))))
    return F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed adjacency line: "), line))
    )


def read_adjacency(lines: DataFrame) -> DataFrame:
    """One merged friend list per user: ``user_id, friends`` (ascending).

    Users whose lines name no usable friend get no row.
    """
    return adjacency_lists(adjacency_edges(lines))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Group a distinct edge set into ``user_id, friends`` sorted lists."""
    return edges.groupBy(F.col("src").alias("user_id")).agg(
        F.array_sort(F.collect_list("dst")).alias("friends")
    )


def adjacency_rejects(lines: DataFrame) -> DataFrame:
    """Lines that yield no friend, each with the first reason that applies.

    Reasons, in order: ``blank`` (empty or only white space),
    ``too_many_fields`` (two or more tabs), ``bad_user`` (first field is not
    an id text), ``no_friends`` (no tab, or no usable entry). A map-only
    filter: no shuffle.
    """
    line = F.col("line")
    parts = _fields(line)
    user = parse_id(F.get(parts, 0))
    has_friend = (F.size(parts) == 2) & F.exists(
        _entries(line),
        lambda e: parse_id(e).isNotNull() & (parse_id(e) != user),
    )
    reason = (
        F.when(is_blank(line), "blank")
        .when(F.size(parts) >= 3, "too_many_fields")
        .when(user.isNull(), "bad_user")
        .otherwise("no_friends")
    )
    return lines.where(~F.coalesce(has_friend & user.isNotNull(), F.lit(False))).select(
        "line_id", "file_name", "line_no", reason.alias("reason")
    )
