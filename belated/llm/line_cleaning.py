"""Line-first cleaning: drop bad lines, then reject the documents that lose too much text.

Everything is a column expression, so it runs inside the scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belated.llm.common import let, words

#: Phrases that mark a short line as site furniture when they make up most of it.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "accept cookies", "enable javascript", "click here", "read more", "sign in", "log in", "lorem ipsum",
               "dolor sit amet", "consectetur adipiscing elit", "share on facebook", "subscribe to our newsletter")
_PHRASE = rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}_])"

_MARK = r"[!-/:-@\[-`{}~]"
_CLOSING = r"[\x22'`()\[\]{}<>.,:;/_-]*+"
#: Marks that end words of ordinary text and code: quotes, brackets, stops and dashes in any number, among them one
#: other mark, ``?!``, ``++``, ``**`` or a double backslash, then one more ``!``, ``?`` or ``**``. Operators and
#: heading signs are ordinary where they stand alone.
_ORDINARY = (rf"(?:(?<!\S)(?:&&|\#{{2,6}}|[!=+*/%&^~:<>-]==?)|{_CLOSING}(?:\?!|!\?|\+\+|\*\*|\\\\|{_MARK})?+{_CLOSING}"
             rf"(?:(?<![!?])[!?]|(?<!\*)\*\*)?+{_CLOSING})(?=\s|$)")
_NOISE = rf"(?={_MARK}{{2}})(?<!{_MARK})(?!{_ORDINARY}){_MARK}{{2,}}+(?=\s|$)"
_WINDOW = 5
#: Bits that hold a window's position beside its fingerprint: texts of up to 2**28 words.
_POSITION_BITS = 28


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document decision.

    A line fails if noise (doubled marks such as ``!!`` or ``$$$``, but not the usual ends of sentences, quotes
    and code) follows more than ``max_marked`` of its words, if it has ``min_bars`` or more free-standing ``|``,
    ``>`` or ``»`` separators (navigation), or if it has at most ``boilerplate_chars`` characters and boilerplate
    phrases hold most of its letters. A document is rejected if the removed lines hold more than ``max_lost`` of
    its characters, if it has fewer than ``min_words`` words, or if more than ``max_repeat_pct`` percent of its
    words lie in repeated five-word windows.
    """

    max_marked: float = 0.3
    min_bars: int = 3
    boilerplate_chars: int = 100
    max_lost: float = 0.5
    min_words: int = 10
    max_repeat_pct: int = 20


def _same_window(w: Column, a: Column, b: Column) -> Column:
    """Whether the packed windows ``a`` and ``b`` (null: none there) hold the same words."""
    mask = (1 << _POSITION_BITS) - 1
    same = F.shiftrightunsigned(a, _POSITION_BITS) == F.shiftrightunsigned(b, _POSITION_BITS)
    at = [(x.bitwiseAND(F.lit(mask)) + 1).cast("int") for x in (a, b)]
    equal = F.slice(w, at[0], _WINDOW) == F.slice(w, at[1], _WINDOW)
    return F.when(same, equal).otherwise(False)


def _repeated_words(w: Column) -> Column:
    """Words of ``w`` inside five-word windows that occur twice or more, the first occurrence included.

    Distinct fingerprints prove a text free of repeats. Otherwise windows are sorted by fingerprint with their
    position in the low bits; neighbours with one fingerprint are compared word by word, so a collision counts
    nothing.
    """
    none = F.lit(0).cast("bigint")
    width = F.lit(_WINDOW).cast("bigint")

    def repeats(prints: Column) -> Column:
        packed = F.sort_array(F.transform(
            prints, lambda x, i: F.shiftleft(x, _POSITION_BITS).bitwiseOR(i.cast("bigint"))))
        return let(packed, lambda p: let(starts(p), covered))

    def starts(p: Column) -> Column:
        found = F.filter(p, lambda x, k: _same_window(w, x, F.get(p, k - 1)) | _same_window(w, x, F.get(p, k + 1))
                         | _same_window(w, x, F.get(p, k - 2)) | _same_window(w, x, F.get(p, k + 2)))
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))

    def covered(s: Column) -> Column:
        gaps = F.transform(s, lambda x, k: F.least(width, F.coalesce(F.get(s, k + 1) - x, width)))
        return F.aggregate(gaps, none, lambda a, x: a + x)

    prints = F.transform(F.sequence(F.lit(0), F.size(w) - _WINDOW),
                         lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(_WINDOW))))
    return F.when(F.size(w) < _WINDOW, none).otherwise(let(prints, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), none).otherwise(repeats(h))))


def _mostly_boilerplate(line: Column) -> Column:
    """Whether boilerplate phrases hold more than half of the line's letters."""

    def letters(text: Column) -> Column:
        return F.length(F.regexp_replace(text, r"\P{L}+", ""))

    lower = F.lower(line)
    return F.when(lower.rlike(_PHRASE), 2 * letters(F.regexp_replace(lower, _PHRASE, " ")) < letters(lower)
                  ).otherwise(False)


def _line_fails(line: Column, rules: LineRules) -> Column:
    marks = F.regexp_count(line, F.lit(_NOISE))
    n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    bars = F.regexp_count(line, F.lit(r"\s[|>»](?=\s)"))
    return (let(marks, lambda m: (m > 0) & (m > rules.max_marked * n_words)) | (bars >= rules.min_bars)
            | ((F.length(line) <= rules.boilerplate_chars) & _mostly_boilerplate(line)))


def line_report(text: Column, rules: LineRules = LineRules()) -> Column:
    """A struct of counts, the cleaned text and the decision for one text; null counts as empty.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one) and
    ``n_repeat_words`` describe the whole text, ``clean_text`` is what the line rules leave, ``lost`` the share
    of characters they removed, ``base_failed`` the decision on the counts alone and ``kept`` the final one.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.split(text, "\n")
    with_word = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    kept_text = F.array_join(F.filter(lines, lambda x: ~_line_fails(x, rules)), "\n")

    def report(found: Column) -> Column:
        c, clean = found["counts"], found["clean"]
        failed = ((c["n_words"] < rules.min_words)
                  | (100 * c["n_repeat_words"] > rules.max_repeat_pct * c["n_words"]))
        lost = F.when(F.length(text) == 0, 0.0).otherwise(1 - F.length(clean) / F.length(text))
        return F.struct(
            c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
            (~failed & (lost <= rules.max_lost)).alias("kept"), lost.alias("lost"), clean.alias("clean_text"))

    return let(F.struct(counts.alias("counts"), kept_text.alias("clean")), report)


def judge_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` beside its ``report``; an empty table gives no rows.

    Keeping the row in one struct lets any other columns pass, whatever their names. Repeated rows are judged
    one by one, and a null or empty text is rejected for having no words.
    """
    return docs.select(F.struct(*docs.columns).alias("row"), line_report(docs[text], rules).alias("report"))


def keep_good_documents(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with all their columns and the text that the line rules leave."""
    judged = judge_lines(docs, text, rules).where("report.kept")
    return judged.select(*(F.col("report.clean_text").alias(c) if c == text else F.col("row")[c].alias(c)
                           for c in docs.columns))
