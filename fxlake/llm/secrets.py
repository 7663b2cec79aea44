"""Secrets in texts: known credential forms, and strings of high entropy.

Known forms are found by pattern. Other candidates are long strings of key-like
characters. Over each, a window slides one character at a time; the entropy of
its characters follows from the counts of the one that leaves and the one that
enters. A candidate whose highest entropy reaches the limit of its character
class is a secret unless the allow-list knows it as harmless.

Everything is a column expression over one row's text, so scans need no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


class Form(NamedTuple):
    """A credential pattern; group and least say which part needs how many characters."""

    kind: str
    pattern: str
    group: int
    least: int


class CharacterClass(NamedTuple):
    """Characters a key may be made of, with the entropy (bits a character) from which it counts as random."""

    name: str
    pattern: str
    least_entropy: float


FORMS = (
    Form("assign", r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", r"AKIA[A-Z0-9]{12,}+", 0, 16),
    Form("hex", r"[0-9a-f]{32,}+", 0, 32),
)
# The longest class last: a candidate belongs to the first that covers it.
CLASSES = (
    CharacterClass("digits", r"^[0-9]+$", 3.1),
    CharacterClass("hex", r"^[0-9a-fA-F]+$", 3.0),
    CharacterClass("letters and digits", r"^[0-9A-Za-z]+$", 3.7),
    CharacterClass("base64", r"^[0-9A-Za-z+/_=-]+$", 3.9),
)
WINDOW = 20
CANDIDATE = rf"(?<![0-9A-Za-z+/_=-])(?=[A-Za-z+/_=-]*[0-9])[0-9A-Za-z+/_=-]{{{WINDOW},}}+"
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",  # UUIDs
    r"(?i)example|placeholder|changeme|your[_-]?(key|token)",
    r"(?i)0123456789|abcdefghij",
    # Paths and names of words and short numbers; the possessive group keeps the stack small on long ones.
    r"^[a-z]+(?:[/_-](?:[a-z]+[0-9]{0,4}|[0-9]{1,4}))++$",
)
_BLOCK = 256


def running_totals(sizes: Column) -> Column:
    """Sum of an array's numbers up to and including each; built by blocks, so long arrays take near-linear time."""
    zero = lambda total: F.struct(total.alias("total"), F.array().cast("array<bigint>").alias("sums"))

    def add(state: Column, size: Column) -> Column:
        total = state["total"] + size
        return F.struct(total.alias("total"), F.array_append(state["sums"], total).alias("sums"))

    def add_block(state: Column, block: Column) -> Column:
        sums = F.aggregate(F.slice(sizes, block * _BLOCK + 1, _BLOCK), zero(state["total"]), add)
        joined = lambda s: F.struct(s["total"].alias("total"), F.concat(state["sums"], s["sums"]).alias("sums"))
        return F.element_at(F.transform(F.array(sums), joined), 1)

    blocks = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _BLOCK).cast("int"))
    return F.when(F.size(sizes) > 0, F.aggregate(blocks, zero(F.lit(0).cast("bigint")), add_block)["sums"])


def _match_columns(df: DataFrame, text: str, pattern: str, name: str) -> DataFrame:
    """Add all matches of a pattern and the places behind them."""
    df = df.withColumn(f"_{name}", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    found = F.size(f"_{name}") > 0
    df = df.withColumn(f"_{name}_gaps", F.when(found, F.split(text, pattern)))
    sizes = F.zip_with(f"_{name}", F.slice(f"_{name}_gaps", 1, F.size(f"_{name}")), lambda m, g: (F.length(m) + F.length(g)).cast("bigint"))
    df = df.withColumn(f"_{name}_sizes", F.when(found, sizes))
    return df.withColumn(f"_{name}_ends", running_totals(F.col(f"_{name}_sizes"))).drop(f"_{name}_gaps", f"_{name}_sizes")


def _spans(name: str, rank: int, wanted) -> Column:
    """Spans of those matches that are wanted, in order."""
    both = F.zip_with(f"_{name}", f"_{name}_ends", lambda m, end: F.struct(m.alias("match"), end.alias("end")))
    kept = F.filter(both, lambda x: wanted(x["match"]))
    span = lambda x: F.struct(
        (x["end"] - F.length(x["match"])).alias("start"), F.lit(rank).alias("rank"), F.lit(name).alias("kind"), x["end"].alias("end")
    )
    return F.coalesce(F.transform(kept, span), F.array().cast(SPAN))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of a string at least that long."""
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    count = lambda part, c: F.length(part) - F.length(F.replace(part, c, F.lit("")))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))

    def slide(state: Column, at: Column) -> Column:
        enters, leaves = F.substring(value, at, F.lit(1)), F.substring(value, at - window, F.lit(1))
        full = at > window
        # The characters that stay when the window moves on to this place.
        stay = F.substring(value, F.greatest(at - window + 1, F.lit(1)), F.least(at - 1, F.lit(window - 1)))
        had, has = count(stay, leaves), count(stay, enters)
        total = state["sum"] + F.when(full, weight(had) - weight(had + 1)).otherwise(0.0) + weight(has + 1) - weight(has)
        least = F.when(at >= window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(total.alias("sum"), least.alias("least"))

    done = F.aggregate(F.sequence(F.lit(1), F.length(value)), start, slide)
    return F.log2(F.lit(float(window))) - done["least"] / window


def _random(value: Column, classes: tuple[CharacterClass, ...], allowed: tuple[str, ...], window: int) -> Column:
    limit = F.lit(float("inf"))
    for kind in reversed(classes):
        limit = F.when(value.rlike(kind.pattern), kind.least_entropy).otherwise(limit)
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | value.rlike(pattern)
    return ~harmless & (highest_entropy(value, window) >= limit)


def find_secrets(
    df: DataFrame,
    text: str = "text",
    forms: tuple[Form, ...] = FORMS,
    classes: tuple[CharacterClass, ...] = CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
    window: int = WINDOW,
    spans: str = "secrets",
) -> DataFrame:
    """Add an array of spans (start, rank, kind, end) in order of start and then kind.

    Places count characters from 0, the end is exclusive. Strings of high entropy
    are of kind 'entropy' and listed where no known form covers them. Null and
    empty texts have no spans. A column that has the name of the new one is
    replaced.
    """
    columns = [c for c in df.columns if c.lower() != spans.lower()]
    out = df.select(*(F.col(f"`{c}`") for c in columns), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    for form in forms:
        out = _match_columns(out, "_text", form.pattern, form.kind)
    out = _match_columns(out, "_text", CANDIDATE, "entropy").drop("_text")
    known = []
    for rank, form in enumerate(forms):
        part = (lambda m: m) if not form.group else (lambda m, f=form: F.regexp_extract(m, f.pattern, f.group))
        known.append(_spans(form.kind, rank, lambda m, f=form, part=part: F.length(part(m)) >= f.least))
    out = out.withColumn("_known", F.concat(*known))
    out = out.withColumn("_random", _spans("entropy", len(forms), lambda m: _random(m, classes, allowed, window)))
    covered = lambda s: F.exists("_known", lambda k: (k["start"] < s["end"]) & (k["end"] > s["start"]))
    found = F.array_sort(F.concat("_known", F.filter("_random", lambda s: ~covered(s))))
    return out.select(*(F.col(f"`{c}`") for c in columns), found.alias(spans))


def redact(df: DataFrame, text: str = "text", spans: str = "secrets", mark: str = "[secret]") -> DataFrame:
    """Replace every span of a text by a mark; overlapping spans become one."""
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(s: Column, x: Column) -> Column:
        gap = F.substring(F.col(text), (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))
        parts = F.when(x["start"] < s["at"], s["parts"]).otherwise(F.concat(s["parts"], F.array(gap, F.lit(mark))))
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), parts.alias("parts"))

    def finish(s: Column) -> Column:
        return F.concat(F.array_join(s["parts"], ""), F.substring(F.col(text), (s["at"] + 1).cast("int"), F.length(text)))

    return df.withColumn(text, F.when(F.size(spans) > 0, F.aggregate(spans, state, step, finish)).otherwise(F.col(text)))
