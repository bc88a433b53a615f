"""Quality rules: does a text look like running prose?

Every text is measured with built-in column functions only. Three base counts
catch fragments and text that repeats itself. The rest are compared with what
prose looks like: the share of each class of characters, and the share of each
of a language's commonest words, both by Jensen-Shannon distance. Texts too
short for a fair histogram are not held to it.

There are common words of English, German, French and Spanish only. A text with
few of them may be good prose of another language, so its words are not judged;
nor are those of a text in one of the four that leaves its common words out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.sources.tables import read_table

# Commonest words of each reference language, most frequent first.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec",
    "es": "de la que el en y los se del un las por con no una su para es al lo",
}
# Zipf's law: the word of rank r makes up about 0.1 / (r + 0.5) of running text.
ZIPF_SHARE, ZIPF_SHIFT = 0.1, 0.5
#: The common words make up about 0.3 of prose in their language; from this share on a text counts as being in it.
TELLING_SHARE = 0.1
# Shares of characters other than white space in prose: small or caseless letters, capitals, digits, punctuation, symbols.
CHARACTER_SHARES = {"letters": 0.93, "capitals": 0.03, "digits": 0.01, "punctuation": 0.025, "symbols": 0.005}
SPACE = r"\x20\x09-\x0D"


def _is_one_of(words: list[str]):
    return lambda word: word.isin(words)


def _jensen_shannon(shares: list[Column], reference: list[float]) -> Column:
    """Distance between two histograms of the same classes: 0 alike, 1 disjoint."""
    total = F.lit(0.0)
    for p, q in zip(shares, reference, strict=True):
        middle = (p + F.lit(q)) / 2
        total += F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.lit(q) * F.log2(F.lit(q) / middle)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _repeated_window_words(hashes: str, width: int) -> str:
    """SQL: words covered by windows whose hash occurs twice or more; sorting puts equal windows side by side."""
    return f"""
    CASE WHEN size(array_distinct({hashes})) = size({hashes}) THEN 0L ELSE
      transform(array(sort_array(transform({hashes}, (h, i) -> struct(h AS h, i AS i)))), s ->
        transform(array(sort_array(transform(
            filter(s, (x, i) -> coalesce(get(s, i - 1).h = x.h, false) OR coalesce(get(s, i + 1).h = x.h, false)),
            x -> x.i))), p ->
          aggregate(transform(p, (x, i) -> least({width}, coalesce(get(p, i + 1) - x, {width}))), 0L, (a, b) -> a + b))[0])[0] END"""


def measure(texts: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """Add the counts and histograms of ``text`` to the columns named in ``keep``; null counts as empty."""
    plain = texts.select(*keep, F.coalesce(text, F.lit("")).alias("text"))
    every_common = sorted({w for common in COMMON_WORDS.values() for w in common.split()})
    split = plain.select(
        *keep,
        F.array_remove(F.split("text", f"[{SPACE}]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
        F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"), "").alias("spoken"),
    )
    counted = split.select(
        *keep,
        F.array_join("words", "").alias("packed"),
        F.size("spoken").alias("n_spoken"),
        F.filter("spoken", _is_one_of(every_common)).alias("common"),
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("CASE WHEN size(words) < 8 THEN array() ELSE transform(sequence(1, size(words) - 7), i -> xxhash64(slice(words, i, 8))) END").alias("windows"),
    )
    coverage = [F.struct(F.size(F.filter("common", _is_one_of(common.split()))).alias("n"), F.array(*map(F.lit, common.split())).alias("words")) for common in COMMON_WORDS.values()]
    lengths = {
        "word_chars": F.length("packed"),
        "n_symbols": F.length(F.regexp_replace("packed", r"[^#*$%&|<>]+", "")),
        "n_capitals": F.length(F.regexp_replace("packed", r"[^\p{Lu}]+", "")),
        "n_digits": F.length(F.regexp_replace("packed", r"[^\p{Nd}]+", "")),
        "n_letters": F.length(F.regexp_replace("packed", r"[^\p{L}\p{M}]+", "")),
        "n_signs": F.length(F.regexp_replace("packed", r"[^#*$%&|<>+=~^@_\\/{}\[\]\p{So}\p{Cc}]+", "")),
    }
    return counted.select(
        *keep, "n_words", "n_dup_lines", "n_spoken", "common",
        F.expr(_repeated_window_words("windows", 8)).alias("n_repeat_words"),
        *[length.cast("long").alias(name) for name, length in lengths.items()],
        F.greatest(*coverage)["words"].alias("reference"),
    ).withColumn("common_counts", F.expr("transform(array(common), c -> transform(reference, r -> size(filter(c, w -> w = r))))[0]"))


def with_verdict(
    measured: DataFrame, max_character_distance: float = 0.2, max_word_distance: float = 0.35, min_characters: int = 250, min_words: int = 100
) -> DataFrame:
    """Add the two distances, ``base_failed`` and ``kept`` to measured texts.

    ``min_characters`` and ``min_words`` are the lengths from which each histogram counts.
    """
    letters = F.greatest(F.col("word_chars"), F.lit(1))
    other = F.greatest(F.col("word_chars") - F.col("n_letters") - F.col("n_digits") - F.col("n_signs"), F.lit(0))
    shares = [(F.col("n_letters") - F.col("n_capitals")) / letters, F.col("n_capitals") / letters, F.col("n_digits") / letters, other / letters, F.col("n_signs") / letters]
    size = len(next(iter(COMMON_WORDS.values())).split())
    reference = [ZIPF_SHARE / (rank + ZIPF_SHIFT) for rank in range(1, size + 1)]
    spoken = F.greatest(F.col("n_spoken"), F.lit(1))
    counts = [F.col("common_counts")[i] / spoken for i in range(size)]
    common = F.expr("aggregate(common_counts, 0, (a, b) -> a + b)") / spoken
    rest = F.greatest(1 - common, F.lit(0.0))
    return (
        measured.withColumn("character_distance", _jensen_shannon(shares, list(CHARACTER_SHARES.values())))
        .withColumn("word_distance", _jensen_shannon([*counts, rest], [*reference, 1 - sum(reference)]))
        .withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & ((F.col("word_chars") < min_characters) | (F.col("character_distance") <= max_character_distance))
            & ((F.col("n_spoken") < min_words) | (common < TELLING_SHARE) | (F.col("word_distance") <= max_word_distance)),
        )
    )


RESULT = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"]


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, distances and verdict.

    Null and empty texts have zero words and fail; repeated rows are judged one by one.
    """
    return with_verdict(measure(docs, F.col("text"), ["doc_id"])).select(*RESULT)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows whose text passes, with all their columns as they were."""
    packed = docs.select(F.struct("*").alias("row"))
    judged = with_verdict(measure(packed, F.col("row.text"), ["row"]))
    # The optimiser moves a filter below the columns it reads and copies their expressions into
    # it, nested many times over here. It leaves a filter on a row number where it is.
    numbered = judged.select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return numbered.where("kept AND number >= 0").select("row.*")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Judge every text of ``documents``."""
    return judge_documents(read_table(spark, base, "documents"))
