"""Personal data: pattern matches as seeds, and identifiers that share the seeds' contexts.

Well-formed e-mail addresses, IP addresses, card and phone numbers are found by pattern. The words around
them become lexical patterns; patterns are scored by how many of their instances are already known, instances
by the patterns they occur in, and instances with a high score join the known ones for the next round. This
finds, say, phone numbers written without a country code where such numbers follow ``call``. Valid identifiers
that a pattern misses because more digits follow them, such as a card's expiry date, are added as well, and so
are secrets: long values with a digit that are set to a name like ``token`` or ``api_key``.

Only column expressions, joins and grouping are used. One document never leaves its row; the pattern-instance
graph is counted with partial aggregation, so a frequent context is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belated.llm.common import let, stored, words

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts only where a match can start, and repeats possessively, so long runs cost linear time.
_LOCAL = "A-Za-z0-9._%+-"
_PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Anything that may be an identifier: the known forms, numbers in groups, and words with a digit or ``@``.
_ITEM = "|".join([_PATTERNS["email"], _PATTERNS["phone"], _PATTERNS["ip"],
                  r"(?<!\S)\(?[0-9][\x20().0-9-]*[0-9](?![^\s.,;:!?)])", r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"])
#: What an unseen identifier of each kind must look like as a whole.
_SHAPES = {
    "email": r"^[^\s@]+@[^\s@]+$",
    "ip": r"^[0-9a-fA-F]*([.:][0-9a-fA-F]*){3,7}$",
    "card": r"^([\x20.-]*[0-9]){12,19}$",
    "phone": r"^[+(]*([\x20().-]*[0-9]){7,15}$",
}
#: A name for credentials, ``=`` or ``:``, and the value. It matches from the sign on, which few texts have.
_SECRET = (r"(?<=(?i:token|secret|passwo?r?d|pwd|credential|(?:api|access|private|secret)[_\x20-]?key)s?[\"']?[\x20\t]{0,3})"
           r"[=:][\x20\t]{0,3}[\"']?(?=[A-Za-z+/_.~-]*[0-9])[A-Za-z0-9+/_.~-]{12,}+")
_CONTEXT_CHARS = 80
_LONG_NUMBER = r"[0-9](?:[\x20-]?[0-9]){13}"
_ISSUED = "^(?:[3-6]|222[1-9]|22[3-9]|2[3-6]|27[01]|2720)"


@dataclass(frozen=True)
class Bootstrap:
    """``rounds`` of scoring; a context pattern counts once ``support`` distinct known identifiers stand in it,
    and an instance is accepted when its patterns' combined confidence reaches ``accept``."""

    rounds: int = 3
    support: int = 5
    accept: float = 0.8


def _running_sum(values: Column) -> Column:
    """Sums up to and including each element, built in blocks so that long arrays are not copied per element."""
    block = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values))).cast("int"))

    def sums(part: Column, first: Column) -> Column:
        start = F.array().cast("array<int>")
        return F.aggregate(part, start, lambda acc, x: F.concat(
            acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), first) + x)))

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda acc, x: acc + x)

    def joined(blocks: Column) -> Column:
        return let(sums(F.transform(blocks, total), F.lit(0)), lambda ends: F.flatten(F.transform(
            blocks, lambda part, i: sums(part, F.coalesce(F.get(ends, i - 1), F.lit(0))))))

    blocks = let(block, lambda size: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int")),
        lambda i: F.slice(values, i * size + 1, size)))
    return F.when(F.size(values) == 0, F.array().cast("array<int>")).otherwise(let(blocks, joined))


def _located(text: Column, pattern: str, make: Callable[[Column, Column, Column, Column], Column]) -> Column:
    """``make(match, start, gaps, i)`` for each leftmost non-overlapping match, in code points from 0."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.struct(found.alias("found"), F.split(text, pattern, -1).alias("gaps"))

    def place(p: Column) -> Column:
        steps = F.transform(p["found"], lambda m, i: F.length(F.get(p["gaps"], i))
                            + F.coalesce(F.length(F.get(p["found"], i - 1)), F.lit(0)))
        return let(_running_sum(steps), lambda starts: F.transform(
            p["found"], lambda m, i: make(m, F.get(starts, i), p["gaps"], i)))

    return let(parts, place)


def _luhn(digits: Column) -> Column:
    def weigh(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return let(F.when(i % 2 == 0, 2 * digit).otherwise(digit), lambda d: F.when(d > 9, d - 9).otherwise(d))

    each = F.transform(F.sequence(F.lit(1), F.length(digits)), weigh)
    return F.aggregate(each, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(\.{part}){{3}}$")
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return let(digits, lambda d: F.when(F.length(d).between(13, 19), _luhn(d)).otherwise(False))


def _spans_of(text: Column, kind: str) -> Column:
    """The valid matches of one kind; a match that fails its check is dropped and not retried."""
    all_of = _located(text, _PATTERNS[kind], lambda m, start, gaps, i: F.struct(
        F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(m)).alias("end"),
        _valid(kind, m).alias("valid")))
    return F.transform(F.filter(all_of, lambda s: s["valid"]),
                       lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _apart(spans: Column | str, others: Column | str) -> Column:
    """The ``spans`` that overlap none of the ``others``."""
    return F.filter(spans, lambda a: ~F.exists(others, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))


def _cards_among_numbers(text: Column) -> Column:
    """Valid cards inside digit runs that fail as a whole, as where an expiry date or a security code follows.

    Only the digit groups of printed cards count (one group, 4-4-4-4, 4-6-5 or 4-6-4) with a first digit that
    card issuers use, so that years and other columns of numbers are left alone.
    """

    def cards(run: Column, offset: Column) -> Column:
        groups = F.split(run, "[ -]")

        def card(groups: Column, starts: Column, i: Column) -> Column:
            sizes = [F.coalesce(F.length(F.get(groups, i + k)), F.lit(0)) for k in range(4)]
            n = (F.when(sizes[0].between(13, 19), 1)
                 .when((sizes[0] == 4) & (sizes[1] == 4) & (sizes[2] == 4) & (sizes[3] == 4), 4)
                 .when((sizes[0] == 4) & (sizes[1] == 6) & sizes[2].isin(4, 5), 3))
            found = let(n, lambda n: F.when(n.isNotNull(), F.array_join(F.slice(groups, i + 1, n), " ")))
            start = offset + F.get(starts, i) - F.length(F.get(groups, i))
            return let(found, lambda c: F.when(c.rlike(_ISSUED) & _valid("card", c), F.struct(
                F.lit("card").alias("kind"), start.alias("start"), (start + F.length(c)).alias("end"))))

        def located(groups: Column) -> Column:
            # Each group ends where the lengths so far and one separator for each earlier group add up to.
            ends = _running_sum(F.transform(groups, lambda g, i: F.length(g) + F.when(i > 0, 1).otherwise(0)))
            return let(ends, lambda ends: F.array_compact(F.transform(groups, lambda g, i: card(groups, ends, i))))

        return let(groups, located)

    def first_of_overlapping(spans: Column) -> Column:
        return F.aggregate(spans, F.array().cast(_SPANS), lambda acc, s: F.when(
            s["start"] >= F.coalesce(F.try_element_at(acc, F.lit(-1))["end"], F.lit(0)),
            F.concat(acc, F.array(s))).otherwise(acc))

    runs = _located(text, _PATTERNS["card"], lambda m, start, gaps, i: F.when(
        (F.length(m) > 13) & ~_valid("card", m), cards(m, start)))
    return F.when(text.rlike(_LONG_NUMBER), first_of_overlapping(F.flatten(F.array_compact(runs)).cast(_SPANS))
                  ).otherwise(F.array().cast(_SPANS))


def _secrets(text: Column) -> Column:
    """Spans of the values that are set to names of credentials."""

    def value(m: Column, start: Column, gaps: Column, i: Column) -> Column:
        end = start + F.length(m)
        size = F.length(F.regexp_extract(m, "[^=:\\s\"']+$", 0))
        return F.struct(F.lit("secret").alias("kind"), (end - size).alias("start"), end.alias("end"))

    return F.when(text.rlike(_SECRET), _located(text, _SECRET, value)).otherwise(F.array().cast(_SPANS))


def pattern_spans(text: Column) -> Column:
    """Spans of every kind found by pattern alone, by kind and then start."""
    return F.when(text.rlike("[0-9@]"), F.concat(*(_spans_of(text, k) for k in KINDS))).otherwise(
        F.array().cast(_SPANS))


def _items(text: Column) -> Column:
    """Everything that may be an identifier, with its seed kind and the contexts it stands in."""

    def item(m: Column, start: Column, gaps: Column, i: Column) -> Column:
        value = F.regexp_replace(m, r"[\s.,;:!?\"')\]]+$", "")
        before = words(F.lower(F.right(F.get(gaps, i), F.lit(_CONTEXT_CHARS))))
        after = words(F.lower(F.left(F.coalesce(F.get(gaps, i + 1), F.lit("")), F.lit(_CONTEXT_CHARS))))
        contexts = let(F.struct(before.alias("l"), after.alias("r")), lambda c: F.array_compact(F.array(
            F.when(F.size(c["l"]) > 0, F.concat(F.element_at(c["l"], -1), F.lit(" _"))),
            F.when(F.size(c["l"]) > 1, F.concat_ws(" ", F.slice(c["l"], -2, 2), F.lit("_"))),
            F.when((F.size(c["l"]) > 0) & (F.size(c["r"]) > 0),
                   F.concat_ws(" ", F.element_at(c["l"], -1), F.lit("_"), F.get(c["r"], F.lit(0)))))))
        kind = F.coalesce(*(F.when(value.rlike(f"^(?:{_PATTERNS[k]})$") & _valid(k, value), F.lit(k))
                            for k in KINDS))
        return F.struct(value.alias("value"), start.alias("start"), (start + F.length(value)).alias("end"),
                        kind.alias("kind"), contexts.alias("contexts"))

    return F.when(text.rlike("[0-9@]"), _located(text, _ITEM, item))


def _accepted(items: DataFrame, how: Bootstrap) -> DataFrame:
    """(value, kind) of unseen identifiers that the scored contexts single out."""
    edges = stored(items.select("value", "kind", F.explode("contexts").alias("pattern")).distinct(), "contexts")
    sizes = edges.groupBy("pattern").agg(F.count_distinct("value").alias("instances"))
    unseen = edges.where("kind IS NULL").select("value", "pattern").distinct()
    seeds = edges.where("kind IS NOT NULL").select("value", "kind", "pattern")
    found = None
    for _ in range(how.rounds):
        known = seeds if found is None else seeds.unionByName(unseen.join(found, "value").select(seeds.columns))
        scored = (known.groupBy("pattern", "kind").agg(F.count_distinct("value").alias("hits"))
                  .where(F.col("hits") >= how.support).join(sizes, "pattern")
                  .select("pattern", "kind", (F.col("hits") / (F.col("instances") + 1)).alias("confidence")))
        fits = F.coalesce(*(F.when(F.col("kind") == k, F.col("value").rlike(_SHAPES[k])) for k in KINDS))
        scores = (unseen.join(scored, "pattern").where(fits).groupBy("value", "kind")
                  .agg((1 - F.exp(F.sum(F.log(1 - F.col("confidence"))))).alias("score"))
                  .where(F.col("score") >= how.accept))
        # One kind for each value: the best scored, then the first by name.
        found = stored(scores.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")),
                       "identifiers")
    return found


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       how: Bootstrap = Bootstrap()) -> DataFrame:
    """``doc_id``, ``text_hash``, ``base`` and ``added`` spans for each row of ``docs``.

    Spans are (kind, start, end) in code points, end exclusive. Null and empty texts have none, repeated rows
    get equal results, an empty table gives no rows, and other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    marked = stored(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("text_hash"),
                                pattern_spans(body).alias("base"), _items(body).alias("items"),
                                _cards_among_numbers(body).alias("cards"), _secrets(body).alias("secrets")),
                    "personal-data")
    items = marked.where("items IS NOT NULL").select("doc_id", "text_hash", F.inline("items"))
    spans = (items.where("kind IS NULL").drop("kind").join(_accepted(items, how), "value")
             .groupBy("doc_id", "text_hash")
             .agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).cast(_SPANS).alias("more")))
    more = stored(spans, "added-spans").withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    # Items that are valid by themselves, and cards among other numbers, count where nothing else was found.
    valid = F.transform(F.filter(F.coalesce("items", F.array()), lambda i: i["kind"].isNotNull()),
                        lambda i: F.struct(i["kind"].alias("kind"), i["start"].alias("start"), i["end"].alias("end")))
    by_context = F.coalesce(_apart("more", "base"), F.array().cast(_SPANS))
    items_too = let(by_context, lambda a: F.concat(a, _apart(_apart(valid, "base"), a)))
    cards_too = let(items_too, lambda a: F.concat(a, _apart(_apart("cards", "base"), a)))
    # A secret counts as a whole, also where some of its digits look like a number of another kind.
    added = let(cards_too, lambda a: F.concat(_apart(a, "secrets"), "secrets"))
    return (marked.join(more, marked.doc_id.eqNullSafe(more.id) & (marked.text_hash == more.hash), "left")
            .select("doc_id", "text_hash", "base", F.array_sort(added).cast(_SPANS).alias("added")))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def by_kind(spans: Column) -> Column:
    """Spans in the order of ``KINDS``, secrets last, each kind in the order given."""
    return F.concat(*(of_kind(spans, kind) for kind in (*KINDS, "secret")))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", how: Bootstrap = Bootstrap()) -> DataFrame:
    """``docs`` with each personal identifier replaced by its kind, such as ``<email>``; a null text stays null."""
    added = (find_personal_data(docs, doc_id, text, how).where(F.size("added") > 0)
             .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "added").distinct())
    more = stored(added, "redactions")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("key"), F.col(text).alias("body"))
    joined = rows.join(more, rows.key.eqNullSafe(more.id) & (F.xxhash64(rows.body) == more.hash), "left")
    last_first = F.reverse(F.array_sort(F.transform(
        "added", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))))
    body = F.when(F.col("added").isNull(), F.col("body")).otherwise(F.aggregate(
        last_first, F.col("body"), lambda acc, s: F.overlay(
            acc, F.concat(F.lit("<"), s["kind"], F.lit(">")), s["start"] + 1, s["end"] - s["start"])))
    clean = joined.select("row", body.alias("body"))
    for kind in KINDS:
        clean = clean.withColumn("body", F.when(F.col("body").rlike("[0-9@]"), _replaced(F.col("body"), kind))
                                 .otherwise(F.col("body")))
    return clean.select(*(F.col("body").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def _replaced(text: Column, kind: str) -> Column:
    """``text`` with the valid matches of one kind replaced, put together from the parts between matches."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(_PATTERNS[kind]), F.lit(0)).alias("found"),
                     F.split(text, _PATTERNS[kind], -1).alias("gaps"))

    def replaced(p: Column) -> Column:
        shown = F.transform(p["found"], lambda m: F.when(_valid(kind, m), F.lit(f"<{kind}>")).otherwise(m))
        return let(shown, lambda new: F.array_join(F.transform(
            p["gaps"], lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit("")))), ""))

    return let(parts, replaced)
