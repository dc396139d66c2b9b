"""Quality rules as a short-circuit cascade of SQL conditions."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.sources.scratch import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Documents on which the rules' costs and rejections are estimated.
SAMPLE = 2000


@dataclass(frozen=True)
class Rule:
    """Rejects a document where ``condition`` holds, an expression over ``text``, ``n_words`` and the counts."""

    name: str
    condition: str


RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", r"3 * n_dup_lines > 1 + regexp_count(text, r'\n')"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("capitals", r"2 * regexp_count(text, r'\p{Lu}') > word_chars"),
    Rule("letters", r"2 * regexp_count(text, r'\p{L}+') < n_words"),
    Rule("shouting", r"5 * regexp_count(text, r'!!|\?\?') > n_words"),
    Rule("cut_off_lines", r"3 * regexp_count(text, r'(\.\.\.|…)[ \t]*(\n|$)') > 1 + regexp_count(text, r'\n')"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words within windows of three words that the text holds twice or more.

    Each window's hash gives its low bits to the window's place, so one sort of plain
    numbers brings equal windows together; full hashes then confirm them.
    """

    def counted(hashes: Column) -> Column:
        bits = F.ceil(F.log2(F.size(hashes) + 1)).cast("int") + 1
        return _let(F.call_function("shiftleft", F.lit(1).cast("long"), bits), lambda room: marked(hashes, room))

    def marked(hashes: Column, room: Column) -> Column:
        def place(x: Column) -> Column:
            return x.bitwiseAND(room - 1).cast("int")

        def twice(ordered: Column) -> Column:
            def same(x: Column, i: Column, step: int) -> Column:
                near = F.get(ordered, i + step)
                close = x.bitwiseXOR(near).bitwiseAND(-room) == 0
                return F.coalesce(close & (F.get(hashes, place(x)) == F.get(hashes, place(near))), F.lit(False))

            return F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i, -1) | same(x, i, 1)), place))

        packed = F.transform(hashes, lambda h, i: h.bitwiseAND(-room).bitwiseOR(i.cast("long")))
        return _let(_let(F.sort_array(packed), twice), covered)

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, n: total + n)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )
    return F.when(F.size(words) > 3, _let(windows, counted)).otherwise(F.lit(0).cast("long"))


def _counts(documents: DataFrame) -> DataFrame:
    """The counts that every document gets, whatever the rules say."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    symbols = sum(F.octet_length("text") - F.octet_length(F.replace("text", F.lit(s))) for s in SYMBOLS)
    return (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
        .withColumn("words", F.array_remove(F.split("text", SPACE), ""))
        .select(
            "doc_id",
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _let(F.col("words"), _repeated_words).alias("n_repeat_words"),
        )
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    )


def cascade(counted: DataFrame, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """``rules`` by rejections per second, most first, as measured on the rows of ``counted``.

    The order decides how soon a bad document is dropped, never which ones are.
    """

    def seconds(condition: str) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = counted.selectExpr(f"count_if({condition})").first()[0]
        return time.perf_counter() - began, rejected

    seconds("n_words < 0")
    least, _ = seconds("n_words < 0")
    worth = {}
    for rule in rules:
        took, rejected = seconds(rule.condition)
        worth[rule.name] = rejected / max(took - least, 1e-3)
    return sorted(rules, key=lambda rule: (-worth[rule.name], rule.name))


def judge(documents: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed`` marks texts of under 50 words and those with more than half of their
    words in repeated windows of three. The others pass through ``rules`` until one rejects
    them; ``kept`` tells whether none did. The rules' order comes from about ``sample``
    documents. A null or empty text has no words and fails; an empty table has no rows;
    repeated rows are judged alike. Other columns are left out.
    """
    rows = documents.count()
    some = documents.sample(min(1.0, sample / max(rows, 1)), seed=7)
    ordered = cascade(stored(_counts(some), "rule-sample"), rules)
    steps = " ".join(f"WHEN {rule.condition} THEN false" for rule in ordered)
    return (
        _counts(documents)
        .withColumn("kept", F.expr(f"CASE WHEN base_failed THEN false {steps} ELSE true END"))
        .drop("text")
    )
