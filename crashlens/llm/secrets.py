"""Finds credentials in texts with Spark's own functions.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings.  Other long strings count as secrets if they look random:
a window slides over the string, and the Shannon entropy of its characters must
reach the threshold of the string's character class somewhere.  The window's
character counts are updated by the character that enters and the one that
leaves.  Strings on an allow-list, such as words joined by slashes, are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern and the least length of its first group, in the order in which kinds are listed.
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", "(AKIA[A-Z0-9]{16,})", 20),
    ("hex", "([0-9a-f]{24,})", 24),
]

CANDIDATE = "([A-Za-z0-9+/_=-]{20,})"
#: Candidates that match one of these as a whole are harmless: words and numbers joined by punctuation or
#: capitals, and identifiers of the form 8-4-4-4-12.  A string isn't made of words if it has a letter
#: next to a digit, a window's length of letters in one case, or capitals scattered as in most random strings: three
#: runs of one or two small letters in a row between them, or two single small letters anywhere.
ALLOWED = ["(?!.*([A-Za-z][0-9]|[0-9][A-Za-z]|[a-z]{20}|[A-Z]{20}|([A-Z]+[a-z]{1,2}){3}[A-Z]|[A-Z][a-z][A-Z].*[A-Z][a-z][A-Z])).*",
           "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"]
#: Character class, its pattern and the least entropy of a window, in bits a character; the first class that fits counts.
CLASSES = [("hexadecimal", "[0-9a-fA-F]+", 3.0), ("any", ".+", 3.7)]
WINDOW = 20

_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def secret_spans(docs: DataFrame, allowed: list[str] = ALLOWED) -> DataFrame:
    """``docs`` with ``spans``: structs of ``start``, ``kind_order``, ``end`` and ``kind``, in that order.

    Places are code points, the end exclusive.  Kinds are those of ``PATTERNS``
    and then ``entropy``.  Spans of different kinds may overlap.  A NULL text has
    no spans.  An existing column ``spans`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = [_located(text, pattern, least) for _, pattern, least in PATTERNS]
    kinds = [_of_kind(i, kind, spans) for i, (spans, (kind, _, _)) in enumerate(zip(found, PATTERNS))]
    harmless = "|".join(f"(?:{pattern})" for pattern in allowed)
    candidates = F.filter(_located(text, CANDIDATE, 1), lambda s: ~F.coalesce(F.regexp_like(s["value"], F.lit(f"^(?:{harmless})$")), F.lit(False)))
    random = F.filter(F.transform(candidates, _random_part), lambda s: s["end"] > 0)
    return docs.withColumn("spans", F.array_sort(F.concat(*kinds, random)))


def _span(order: int, kind: str, start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"))


def _of_kind(order: int, kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: _span(order, kind, s["start"], s["end"]))


def _located(text: Column, pattern: str, least: int) -> Column:
    """Matches from left to right as structs (start, end, value), if the first group has ``least`` characters.

    The text between matches and the matches themselves add up to the places.
    """
    matches = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"))
    parts = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match["all"]).alias("length"), match["value"].alias("value")))
    none = F.expr("cast(array() AS array<struct<start:int,end:int,value:string>>)")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["length"], F.lit(0))
        match = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        spans = F.when(F.length(part["value"]) >= least, F.concat(state["spans"], match)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    located = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), located).otherwise(none)


def _random_part(candidate: Column) -> Column:
    """The span from the first to the last window of a candidate that looks random; its end is 0 if none does."""
    value = candidate["value"]
    bits = F.lit(CLASSES[-1][2])
    for _, pattern, least in reversed(CLASSES[:-1]):
        bits = F.when(F.regexp_like(value, F.lit(f"^{pattern}$")), F.lit(least)).otherwise(bits)
    # A window's entropy is log2(WINDOW) less the mean of log2(count) over its characters.
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    nothing = F.struct(F.lit(0).alias("at"), F.array_repeat(F.lit(0), len(_CHARACTERS)).alias("counts"), F.lit(0.0).alias("sum"),
                       F.lit(0).alias("first"), F.lit(0).alias("last"))

    def slide(state: Column, character: Column) -> Column:
        at = state["at"] + 1
        entering, leaving = character["entering"], character["leaving"]
        more, less = F.get(state["counts"], entering - 1), F.get(state["counts"], leaving - 1)
        changed = F.when(entering == leaving, F.lit(0.0)).otherwise(
            F.get(weights, more + 1) - F.get(weights, more) + F.coalesce(F.get(weights, less - 1) - F.get(weights, less), F.lit(0.0)))
        total = state["sum"] + changed
        counts = F.transform(state["counts"], lambda n, i: n + (i == entering - 1).cast("int") - (i == leaving - 1).cast("int"))
        random = (at >= WINDOW) & (math.log2(WINDOW) - total / WINDOW >= bits)
        return F.struct(at.alias("at"), counts.alias("counts"), total.alias("sum"),
                        F.when(random & (state["first"] == 0), at).otherwise(state["first"]).alias("first"),
                        F.when(random, at).otherwise(state["last"]).alias("last"))

    entering = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_CHARACTERS), c))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), entering), F.lit(1), F.size(entering))
    characters = F.zip_with(entering, leaving, lambda new, old: F.struct(new.alias("entering"), old.alias("leaving")))
    start = candidate["start"]
    return F.aggregate(characters, nothing, slide, lambda s: _span(
        len(PATTERNS), "entropy", start + s["first"] - WINDOW, F.when(s["last"] > 0, start + s["last"]).otherwise(0)))
