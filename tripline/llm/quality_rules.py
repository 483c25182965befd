"""Quality rules: counts per text, and how far its characters and common words are from usual ones.

All steps are DataFrame functions. A text's histogram of character classes and
its histogram of common words are compared with those usual in its language, by the
Jensen-Shannon distance (0 to 1); texts with few words are not judged by it,
as their histograms say little. What is usual in a language is learned from the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.session import checkpoint_root

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Classes of characters other than white space, and their shares in running text where none are learned. The rest are letters.
CLASSES = {"capital": (r"[A-Z]+", 0.03), "digit": (r"[0-9]+", 0.01), "symbol": (r"[#*$%&|<>=_{}\[\]~^\\]+", 0.002), "mark": (r"[.,;:!?'\"()-]+", 0.035)}

#: The most common short words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "a", "in", "that", "is"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los"),
}
#: Share of all words that a language's common words have in running text where none is learned.
COMMON_SHARE = 0.25


@dataclass(frozen=True)
class Usual:
    """What is usual in a language: the shares of `CLASSES` in its characters and of its `COMMON_WORDS` in its words."""

    classes: tuple[float, ...]
    words: tuple[float, ...]


GENERAL = {
    language: Usual(tuple(share for _, share in CLASSES.values()), (COMMON_SHARE / len(words),) * len(words))
    for language, words in COMMON_WORDS.items()
}


def share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def divergence(own: Column, usual: Column) -> Column:
    """The Jensen-Shannon distance of two histograms (arrays of shares), base 2."""

    def toward(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(own, usual, lambda p, q: toward(p, q) + toward(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2))


def repeated_words(windows: Column) -> Column:
    """How many words lie in five-word windows found more than once, from the sorted (hash, place) of all windows.

    A window is repeated if its neighbour in that order has the same hash. Of
    the places in order, each adds five words or, if the next begins sooner,
    those up to the next."""
    same = F.filter(
        windows,
        lambda w, i: (w["h"] == F.get(windows, i - 1)["h"]) | (w["h"] == F.get(windows, i + 1)["h"]),
    )
    places = F.sort_array(F.transform(same, lambda w: w["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-5).alias("at"))
    return F.aggregate(
        places,
        start,
        lambda s, p: F.struct((s["n"] + F.least(F.lit(5), p - s["at"])).alias("n"), p.alias("at")),
        lambda s: s["n"].cast("bigint"),
    )


def measured(docs: DataFrame) -> DataFrame:
    """Counts of every text: words, characters in words, symbols, repeated lines and words, character classes, common words.

    A null text counts as an empty one. `lang` is null if the table has no such column."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    split = docs.select(
        "doc_id", lang.alias("lang"), text.alias("text"), F.filter(F.split(text, WHITE), lambda w: w != "").alias("words")
    )
    hashed = split.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), F.size("words").alias("n"))
    h = F.col("hashes")
    window = F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("n") - 5, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(5)]),
    )
    windows = hashed.select("*", F.when(F.col("n") >= 5, window).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("h"), i.alias("i"))))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    ready = windows.select(
        "doc_id", "lang", "text", "words", F.col("n").cast("bigint").alias("n_words"), lines.alias("lines"),
        F.when(repeated, placed).alias("placed"), F.array_join("words", "").alias("joined"),
    )
    joined = F.col("joined")
    size = F.char_length(joined)
    without = lambda pattern: (size - F.char_length(F.regexp_replace(joined, pattern, ""))).cast("bigint")
    known = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    common = F.filter("words", lambda w: w.isin(known))
    counted = ready.select(
        "doc_id", "lang", "n_words", size.cast("bigint").alias("word_chars"), without("[#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("placed").isNull(), F.lit(0).cast("bigint")).otherwise(repeated_words(F.col("placed"))).alias("n_repeat_words"),
        *[without(pattern).alias(name) for name, (pattern, _) in CLASSES.items()], common.alias("common"),
    )
    of = {w: F.size("common") - F.size(F.array_remove("common", w)) for w in known}
    return counted.select(
        *[c for c in counted.columns if c != "common"],
        *[F.array(*[of[w] for w in ws]).alias(f"common_{language}") for language, ws in COMMON_WORDS.items()],
    )


def failed() -> Column:
    """Whether the counts alone speak against a text: below 10 words, or over a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def class_shares() -> list[Column]:
    return [share(F.col(name), F.col("word_chars")) for name in CLASSES]


def word_shares(language: str) -> list[Column]:
    counts = F.col(f"common_{language}")
    return [share(F.get(counts, F.lit(i)), F.col("n_words")) for i in range(len(COMMON_WORDS[language]))]


def learned(counts: DataFrame, least_words: int = 50, least_texts: int = 100) -> dict[str, Usual]:
    """What is usual in each language of `COMMON_WORDS`: the medians over all its texts that the counts allow.

    A median stands firm while less than half of a language's texts are odd. Languages with fewer than
    `least_texts` such texts keep the general shares. One aggregation, with a row per language."""
    good = counts.where(~failed() & (F.col("n_words") >= least_words) & F.col("lang").isin(*COMMON_WORDS))
    middle = lambda shares: F.array(*[F.percentile_approx(x, 0.5, F.lit(1000)) for x in shares])
    words = [F.when(F.col("lang") == F.lit(x), middle(word_shares(x))).alias(x) for x in COMMON_WORDS]
    found = good.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), middle(class_shares()).alias("classes"), *words).collect()
    return GENERAL | {r["lang"]: Usual(tuple(r["classes"]), tuple(r[r["lang"]])) for r in found if r["texts"] >= least_texts}


def whole(shares: list[Column]) -> Column:
    """A histogram from some shares, with what remains as the last one."""
    return F.array(*shares, F.greatest(F.lit(0.0), 1 - sum(shares[1:], shares[0])))


def whole_usual(shares: tuple[float, ...]) -> Column:
    return F.array(*map(F.lit, shares), F.lit(1 - sum(shares)))


def judged(docs: DataFrame, farthest: float = 0.22, farthest_words: float = 0.92, least_words: int = 50) -> DataFrame:
    """Every text's counts, its two distances and the verdict `kept`.

    `class_distance` compares character classes, `word_distance` the shares of common words, both with what is
    usual in the text's language (`lang`); the latter is given as a part of the distance that a text without any
    common word has. A text without a language is compared with the nearest one. One in a
    language without common words here is not compared: its distances are null.
    Such texts, and those of under `least_words` words, are judged by the counts alone (`failed`)."""
    checkpoint_root(docs.sparkSession)
    counts = measured(docs).checkpoint()
    usual = learned(counts, least_words)
    own = counts.withColumns({"classes": whole(class_shares())} | {f"words_{x}": whole(word_shares(x)) for x in usual})

    def from_words(language: str, shares: tuple[float, ...]) -> Column:
        none = F.array(*[F.lit(0.0)] * len(shares), F.lit(1.0))
        return divergence(F.col(f"words_{language}"), whole_usual(shares)) / divergence(none, whole_usual(shares))

    def distance(of: dict[str, Column]) -> Column:
        known = F.coalesce(*[F.when(F.col("lang") == language, d) for language, d in of.items()])
        return F.when(F.col("lang").isNull(), F.least(*of.values())).otherwise(known)

    far = (F.col("class_distance") > farthest) | (F.col("word_distance") > farthest_words)
    return (
        own.withColumns({
            "class_distance": distance({x: divergence(F.col("classes"), whole_usual(u.classes)) for x, u in usual.items()}),
            "word_distance": distance({x: from_words(x, u.words) for x, u in usual.items()}),
            "base_failed": failed(),
        })
        .withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < least_words) | ~F.coalesce(far, F.lit(False))))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "class_distance", "word_distance")
    )
