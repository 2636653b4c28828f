"""Finds secrets in texts by patterns and by tests of randomness, with built-in functions only.

Three patterns give the base: values assigned to names such as ``password``, access
keys that start with AKIA, and long hexadecimal strings. Other long strings in a
usual encoding (see ``ENCODINGS``) are tested for randomness: a chi-squared test for
an even use of the alphabet, a test of runs above and below its middle, and one of
the correlation of neighbours. Words, serial numbers and paths fail at least one.

Short ordinary strings fail more seldom than long ones, so strings of like length are judged
together. The chances of random strings are spread evenly from 0 to 1 and those of others lie near
0; so the number of high chances tells how many strings of a length are random, and how many above any limit
are not. The limit of each length is the lowest that keeps the others to a share of
``FALSE_DISCOVERIES`` of what is reported, as ``random``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.llm.links import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_CHARS = 8
#: A greedy run that is long enough starts where the unbounded pattern would start it.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
OTHER = r"[A-Za-z0-9+/_-]{24,}"
KINDS = ("assign", "access", "hex", "random")
#: Encodings from narrow to wide: what a string must look like, and the alphabet in its order.
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef"),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
FALSE_DISCOVERIES = 0.05
#: The three tests overlap; on random strings, the worst of them is spread as that of so many independent ones.
INDEPENDENT_TESTS = 2.6
#: Chances in the first steps count as high; hardly any ordinary string has one.
HIGH_STEPS = 2
#: Chances below a thousandth are never reported.
LAST_REPORTED = 11
#: Strings of 24 to 35 characters are one class of length, then 36 to 53 and so on.
LENGTH_STEP = 1.5
#: Chances are ranked in steps of a quarter power of ten, down to 10**-10.
CHANCE_STEPS, LAST_STEP = 4, 40


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, kind, end, found) of a pattern's matches; characters count from 0, the end is exclusive.

    The matches and the stretches between them take turns, so their lengths give the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = "array<struct<start:int,kind:int,end:int,found:string>>"
    walk = F.aggregate(
        F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))),
        F.struct(F.lit(0).alias("at"), F.array().cast(empty).alias("out")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
            F.concat(acc["out"], F.array(F.struct(
                (acc["at"] + F.length(x["gap"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"), x["match"].alias("found")))).alias("out")),
        lambda acc: acc["out"])
    return F.when(text.rlike(pattern), walk).otherwise(F.array().cast(empty))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(700.0))))


def chance_of_random(found: Column) -> Column:
    """Chance that a random string fares as badly in the worst of the three tests; NULL if in no encoding."""
    def tested(alphabet: str) -> Column:
        size, n = len(alphabet), F.length(found).cast("double")
        places = F.transform(F.split(found, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double") - (size + 1) / 2)

        def total(values: Column, term: object) -> Column:
            return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + term(x))

        uses = total(F.array_distinct(F.split(found, "")), lambda c: F.pow(n - F.length(F.replace(found, c, F.lit(""))), F.lit(2.0)))
        spread = 2 / (9 * (size - 1))
        even = (F.pow((uses * size / n - n) / (size - 1), F.lit(1 / 3)) - (1 - spread)) / spread ** 0.5
        pairs = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        high = total(places, lambda x: (x > 0).cast("double"))
        mean = 2 * high * (n - high) / n + 1
        runs = 1 + total(pairs, lambda p: ((p["a"] > 0) != (p["b"] > 0)).cast("double"))
        turns = F.abs(runs - mean) / F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-6)))
        serial = F.abs(total(pairs, lambda p: p["a"] * p["b"])) / F.greatest(total(places, lambda x: x * x), F.lit(1e-6)) * F.sqrt(n)
        return 1 - F.pow(1 - F.least(_tail(even), 2 * _tail(turns), 2 * _tail(serial), F.lit(1.0)), F.lit(INDEPENDENT_TESTS))

    out = F.lit(None).cast("double")
    for shape, alphabet in reversed(ENCODINGS):
        out = F.when(found.rlike(shape), tested(alphabet)).otherwise(out)
    return out


def _reported(tests: DataFrame) -> dict[int, int]:
    """Per class of length, the last step of chance at which strings are reported; none if -1."""
    counts = tests.groupBy("size_class", "step").agg(F.count(F.lit(1)).alias("n")).collect()  # a few hundred rows at most
    limits = {}
    for size in {r["size_class"] for r in counts}:
        own = {r["step"]: r["n"] for r in counts if r["size_class"] == size}
        high, reported, limits[size] = sum(own.get(step, 0) for step in range(HIGH_STEPS)), 0, -1
        random = (high + 1) / (1 - 10 ** (-HIGH_STEPS / CHANCE_STEPS))
        for step in range(LAST_REPORTED + 1):
            reported += own.get(step, 0)
            if reported - random * (1 - 10 ** (-(step + 1) / CHANCE_STEPS)) <= FALSE_DISCOVERIES * reported:
                limits[size] = step
    return limits


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, base, added) for every row of ``docs``: arrays of (start, kind, end), sorted.

    ``kind`` is a place in ``KINDS``. NULL counts as an empty text. Added spans never
    overlap base ones. Repeated rows and rows without an id each give a row of their own.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    assigned = F.filter(spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= ASSIGN_CHARS)
    found = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.concat(assigned, spans(text, ACCESS, "access"), spans(text, HEX, "hex")).alias("base"),
                        spans(text, OTHER, "random").alias("others"))
    apart = F.filter("others", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    tested = F.transform(apart, lambda o: F.struct(
        o["start"].alias("start"), o["kind"].alias("kind"), o["end"].alias("end"),
        F.floor(F.log(LENGTH_STEP, (o["end"] - o["start"]) / 24)).cast("int").alias("size_class"), chance_of_random(o["found"]).alias("chance")))
    step = F.least(F.lit(LAST_STEP), F.floor(-CHANCE_STEPS * F.log10(F.greatest("t.chance", F.lit(1e-300))))).cast("int")
    found = stored(found.select("doc_id", F.array_sort(F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["kind"].alias("kind"), b["end"].alias("end")))).alias("base"),
                                F.filter(tested, lambda t: t["chance"].isNotNull()).alias("tested")))
    limits = _reported(found.select(F.explode("tested").alias("t")).select("t.size_class", step.alias("step")))

    def is_random(t: Column) -> Column:
        out = F.lit(False)
        for size, limit in limits.items():
            out = F.when(t["size_class"] == size, t["chance"] > 10 ** (-(limit + 1) / CHANCE_STEPS)).otherwise(out)
        return out

    added = F.transform(F.filter("tested", is_random), lambda t: F.struct(t["start"].alias("start"), t["kind"].alias("kind"), t["end"].alias("end")))
    return found.select("doc_id", "base", F.array_sort(added).alias("added"))


def spans_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
