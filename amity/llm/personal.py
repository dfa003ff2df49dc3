"""Personal data in whole texts: email and IP addresses, card and phone
numbers.

Strict patterns with their checks find most of it, and what they find always
counts. Looser patterns propose further spans. Three kinds of labelers vote
on every span, strict or loose: its form, a gazetteer, and the words next to
it. Expectation-maximisation weighs the labelers by how well they agree, and
the probabilities it gives to the spans train a small classifier on their
features, which decides on the loose ones.

Everything runs on DataFrame functions. Only vote patterns and feature
counts, a few hundred rows however large the corpus, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.session import materialize

KINDS = ("email", "ip", "card", "phone")

# A run of local characters starts a match at its first character only, or
# where the last match ended; elsewhere the pattern would try each of them.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"\b[A-Za-z0-9._%+-]{1,64} ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63}"
    r"(?: ?(?:[(\[](?:dot|DOT)[)\]]|\.) ?[A-Za-z0-9-]{1,63}){1,5}",
    "phone": r"(?<![0-9A-Za-z.+-])(?:\([0-9]{2,4}\) ?|00[0-9]{1,3}[ -])[0-9]{2,4}(?:[ .-][0-9]{2,5}){1,4}(?![0-9A-Za-z])",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Words that announce a kind of personal data, in English, German, French and
# Spanish.
ANNOUNCED = {
    "email": "mail|email|e-mail|contact|write|kontakt|courriel|correo|schreiben",
    "ip": "ip|address|host|server|adresse|direccion",
    "card": "card|visa|mastercard|credit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|handy|appelez|telefono|llame",
}
# What comes before numbers and names that are nobody's.
OTHERWISE = r"(?:isbn|version|v|no|nr|id|token|key|hash|total|sum|=|#|\$|€)[ .:=\"]*$"
# Last labels of common mail domains; first digits of card issuers; country
# codes of more than fifty million people in Europe and the Americas.
GAZETTEER = {
    "email": r"[.)\] ](?:com|org|net|edu|gov|de|fr|es|uk|io|info)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|22[4-9]|2[3-5][0-9])",
    "card": "^[3-6]",
    "phone": r"^(?:\+|00)(?:1|7|33|34|39|44|49|52|55|57)|555",
}

# Spans to mask that are sent to every task; more are joined by a shuffle.
MASKS_SENT = 1_000_000


@dataclass
class SpanModel:
    """The labelers' reliabilities, and the classifier's weight for each
    ``kind:feature`` and its intercept."""

    reliability: dict[str, float]
    weights: dict[str, float]
    intercept: float


LABELERS = ("form", "gazetteer", "context")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others."""
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    doubled = lambda i: digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0)
    total = F.aggregate(places, F.lit(0), lambda s, i: s + F.when(i % 2 == 0, doubled(i)).otherwise(digit(i)))
    return total % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(~F.length(digits).between(16, 19), False)
        .otherwise(_luhn(digits))
    )


def _candidates(docs: DataFrame) -> DataFrame:
    """A row per match of any pattern, and one without ``kind`` per
    document; ``gap`` is the length of the text since the last match."""
    patterns = [(k, p, True) for k, p in STRICT.items()] + [(k, p, False) for k, p in LOOSE.items()]
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64("doc_id", "text").alias("doc"),
        "doc_id",
        text.alias("text"),
        *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"m{i}") for i, (_, p, _) in enumerate(patterns)),
    ).select(
        "row",
        "doc",
        "doc_id",
        *(f"m{i}" for i in range(len(patterns))),
        *(
            F.when(F.size(f"m{i}") > 0, F.split("text", p, -1)).alias(f"g{i}")
            for i, (_, p, _) in enumerate(patterns)
        ),
    )

    def rows(i: int, kind: str, strict: bool) -> Column:
        gaps = F.col(f"g{i}")
        return F.transform(
            F.col(f"m{i}"),
            lambda m, n: F.struct(
                F.lit(kind).alias("kind"),
                F.lit(strict).alias("strict"),
                n.alias("n"),
                F.length(gaps[n]).alias("gap"),
                m.alias("value"),
                F.right(gaps[n], F.lit(24)).alias("left"),
                F.left(gaps[n + 1], F.lit(8)).alias("right"),
            ),
        )

    none = F.array(F.struct(*(F.lit(None).cast(t).alias(c) for c, t in (
        ("kind", "string"), ("strict", "boolean"), ("n", "int"), ("gap", "int"),
        ("value", "string"), ("left", "string"), ("right", "string"),
    ))))
    every = F.concat(none, *(rows(i, k, s) for i, (k, _, s) in enumerate(patterns)))
    return found.select("row", "doc", "doc_id", F.explode(every).alias("c")).select("row", "doc", "doc_id", "c.*")


def _spans(docs: DataFrame) -> DataFrame:
    """Candidates with ``start``, ``end`` and the labelers' votes (1 for
    personal data, -1 against, 0 for none), stored."""
    so_far = Window.partitionBy("row", "kind", "strict").orderBy("n")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far).cast("int")
    kind, value, left = F.col("kind"), F.col("value"), F.lower("left")
    by_kind = lambda table: F.coalesce(*(F.when(kind == k, v) for k, v in table.items()))
    announced = by_kind({k: left.rlike(rf"\b(?:{w})\b[^a-z0-9]*$") for k, w in ANNOUNCED.items()})
    listed = by_kind({k: F.lower(value).rlike(p) for k, p in GAZETTEER.items()})
    enclosed = left.rlike(r"[a-z0-9]$") | F.lower("right").rlike(r"^[a-z0-9]")
    spans = (
        _stored_candidates(docs)
        .withColumn("end", end)
        .withColumn("valid", F.when(F.col("strict"), _valid(kind, value)).otherwise(F.length(_digits(value)).between(8, 15) | (kind == "email")))
        .select(
            "row",
            "doc",
            "doc_id",
            "kind",
            "strict",
            "valid",
            (F.col("end") - F.length("value")).alias("start"),
            "end",
            F.when(F.col("valid") & ~enclosed, 1).otherwise(-1).alias("form"),
            F.when(listed, 1).otherwise(-1).alias("gazetteer"),
            F.when(announced, 1).when(left.rlike(OTHERWISE), -1).otherwise(0).alias("context"),
            F.array(
                F.concat_ws(":", kind, F.lit("size"), F.least(F.length("value"), F.lit(40)) / 4),
                F.concat_ws(":", kind, F.lit("before"), F.regexp_replace(F.right("left", F.lit(1)), r"[^ (\"=:,.;]", "x")),
                F.concat_ws(":", kind, F.lit("after"), F.regexp_replace(F.left("right", F.lit(1)), r"[^ )\"=:,.;]", "x")),
                F.concat_ws(":", kind, F.lit("valid"), F.col("valid").cast("string")),
                F.concat_ws(":", kind, F.lit("listed"), listed.cast("string")),
            ).alias("features"),
        )
    )
    return materialize(spans, "spans")


def _stored_candidates(docs: DataFrame) -> DataFrame:
    # Stored, as the row numbers must stay the same for all later steps.
    return materialize(_candidates(docs), "candidates")


def weigh_labelers(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[list[float], dict]:
    """Reliability of each labeler, and the probability of personal data for
    each pattern of votes, by expectation-maximisation over pattern counts."""
    right, prior = [0.8] * len(LABELERS), 0.5
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior))
            odds += sum(v * math.log(a / (1 - a)) for v, a in zip(votes, right))
            chance[votes] = 1 / (1 + math.exp(-odds))
        total = sum(n for _, n in patterns)
        # One made-up agreement and disagreement each keep every value
        # between zero and one.
        prior = (1 + sum(n * chance[v] for v, n in patterns)) / (2 + total)
        for j in range(len(LABELERS)):
            cast = [(v[j], n, chance[v]) for v, n in patterns if v[j]]
            agree = sum(n * (p if v > 0 else 1 - p) for v, n, p in cast)
            right[j] = min(0.99, max(0.5, (1 + agree) / (2 + sum(n for _, n, _ in cast))))
    return right, chance


def train(spans: DataFrame) -> SpanModel:
    """Weigh the labelers on all ``spans`` and fit the classifier to the
    probabilities that follow."""
    seen = spans.where("kind is not null").groupBy(*LABELERS).count().collect()
    right, chance = weigh_labelers([(tuple(r[c] for c in LABELERS), r["count"]) for r in seen])
    if not seen:
        return SpanModel(dict(zip(LABELERS, right)), {}, 0.0)
    table = F.create_map(*(F.lit(x) for v, p in chance.items() for x in (",".join(map(str, v)), p)))
    belief = table[F.concat_ws(",", *LABELERS)]
    held = spans.where("kind is not null").select(belief.alias("p"), "features")
    totals = held.agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).first()
    counts = (
        held.select("p", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
        .collect()
    )
    odds = lambda yes, no: math.log((yes + 1) / (no + 1))
    base = odds(totals["yes"], totals["no"])
    return SpanModel(
        dict(zip(LABELERS, right)), {r["feature"]: odds(r["yes"], r["no"]) - base for r in counts}, base
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with all its spans.

    Returns ``doc`` (a hash of id and text), ``doc_id`` and ``spans``, an
    array of ``kind_no`` (place in ``KINDS``), ``start``, ``end`` and
    ``strict``, sorted. Positions count characters, the end is exclusive.
    Null and empty texts have no spans. ``docs`` has ``doc_id, text``; other
    columns are ignored.
    """
    spans = _spans(docs)
    model = train(spans)
    weights = F.create_map(*(F.lit(x) for kv in model.weights.items() for x in kv)) if model.weights else None
    score = (
        F.aggregate("features", F.lit(model.intercept), lambda s, f: s + F.coalesce(weights[f], F.lit(0.0)))
        if weights is not None
        else F.lit(0.0)
    )
    sure = F.col("strict") & F.col("valid")
    # A loose span counts only where it overlaps no strict one. Both windows
    # grow by a row at a time; of equal spans the first one sees the strict.
    in_order = Window.partitionBy("row").orderBy("start", "end", F.desc("strict"))
    in_reverse = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end"), "strict")
    reached = F.max(F.when(sure, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    next_one = F.min(F.when(sure, F.col("start"))).over(in_reverse.rowsBetween(Window.unboundedPreceding, 0))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(next_one, F.col("end")) >= F.col("end"))
    kept = spans.withColumn(
        "kept", F.when(sure, True).when(F.col("strict"), False).otherwise(F.col("valid") & (score > 0) & free)
    )
    kind_no = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    return kept.groupBy("row", "doc", "doc_id").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("kept"), F.struct(kind_no.alias("kind_no"), "start", "end", "strict")))
        ).alias("spans")
    ).drop("row")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind, as in ``[EMAIL]``.

    Columns and rows stay; null texts stay null. Where spans overlap, the
    first one's kind stands for both.
    """
    spans = (
        find_personal_data(docs)
        .where(F.size("spans") > 0)
        .dropDuplicates(["doc", "doc_id"])
        .select("doc", "doc_id", F.explode("spans").alias("s"))
        .select("doc", "doc_id", "s.start", "s.end", "s.kind_no")
    )
    earlier = Window.partitionBy("doc", "doc_id").orderBy("start", "end", "kind_no").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        spans.withColumn("kept_from", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy(F.col("doc").alias("_doc"), F.col("doc_id").alias("_doc_id"))
        .agg(
            # Spans that begin inside an earlier one only lengthen what is left out.
            F.array_sort(
                F.collect_list(F.when(F.col("start") >= F.col("kept_from"), F.struct("kept_from", "start", "kind_no")))
            ).alias("_cuts"),
            F.max("end").alias("_reach"),
        )
    )
    ready = materialize(cuts, "masks")
    if (ready.agg(F.sum(F.size("_cuts"))).first()[0] or 0) <= MASKS_SENT:
        ready = F.broadcast(ready)

    same = (F.xxhash64("doc_id", "text") == F.col("_doc")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    # Characters are told apart once per text, as finding a place in a text
    # means reading it up to there.
    characters = F.when(F.col("_cuts").isNotNull(), F.split("text", ""))
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    kept = lambda start, n: F.array_join(F.slice("_characters", start + 1, n), "")
    pieces = F.transform(
        "_cuts", lambda c: F.concat(kept(c["kept_from"], c["start"] - c["kept_from"]), names[c["kind_no"]])
    )
    rest = kept(F.col("_reach"), F.size("_characters"))
    new_text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return docs.join(ready, same, "left").withColumn("_characters", characters).select(
        *(new_text.alias("text") if c == "text" else docs[c] for c in docs.columns)
    )
