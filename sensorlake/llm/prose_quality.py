"""Quality rules: does a document look like running text of its language?

Two histograms of a document, over character classes and over groups of common words,
are compared with those of ordinary prose by Jensen-Shannon distance.  Short texts vary
too much for that and are left to the plain rules: a least number of words, and a limit
on words inside repeated passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import read

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
PASSAGE_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.3

# Share of each character class in prose; German writes its nouns with capitals.
CHARACTERS = {"space": 0.16, "capital": 0.03, "digit": 0.01, "symbol": 0.002, "punctuation": 0.03, "letter": 0.768}
MOST_CHARACTER_DISTANCE = 0.16
LEAST_CHARACTERS = 200

# Common words by group, and each group's share of all words in prose.
COMMON_WORDS = {
    "en": {"the a an this that": 0.11, "of to in for with on at by from as": 0.13, "and or is are was be it": 0.08},
    "de": {"der die das den dem des ein eine": 0.11, "in zu von mit auf für im an": 0.08,
           "und ist nicht sich als auch es": 0.08},
    "fr": {"le la les un une des du": 0.12, "de à en dans par pour sur avec": 0.12, "et est que qui ne pas il": 0.08},
    "es": {"el la los las un una del": 0.11, "de a en por con para": 0.13, "y que se es no su lo": 0.09},
}
MOST_WORD_DISTANCE = 0.22
LEAST_PROSE_WORDS = 50


def with_value(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = PASSAGE_WORDS) -> Column:
    """Words inside passages of ``size`` words that occur twice or more in the text."""

    def covered(passages: Column) -> Column:
        placed = F.array_sort(F.transform(passages, lambda p, at: F.struct(p.alias("passage"), at.alias("at"))))

        def starts(rows: Column) -> Column:
            same = lambda row, other: F.coalesce(F.get(rows, other)["passage"] == row["passage"], F.lit(False))
            return F.array_sort(F.transform(F.filter(rows, lambda row, i: same(row, i - 1) | same(row, i + 1)),
                                            lambda row: row["at"]))

        none = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(with_value(placed, starts), none, lambda seen, at: F.struct(
            at.alias("last"), (seen["n"] + F.least(F.lit(size), at - seen["last"])).alias("n")), lambda seen: seen["n"])

    def counted(found: Column) -> Column:
        passages = F.transform(F.sequence(F.lit(1), F.size(found) - size + 1),
                               lambda at: F.xxhash64(F.slice(found, at, size)))
        return F.when(F.size(found) <= size, 0).otherwise(with_value(passages, lambda p: F.when(
            F.size(F.array_distinct(p)) == F.size(p), 0).otherwise(covered(p))))

    return with_value(words, counted)


def distance(shares: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 for equal to 1 for disjoint histograms."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    total = sum((part(p, F.lit(q)) + part(F.lit(q), p) for p, q in zip(shares, reference)), F.lit(0.0))
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def character_distance(c: dict[str, Column]) -> Column:
    counted = [c["n_chars"] - c["word_chars"], c["n_capitals"], c["n_digits"], c["n_symbols"], c["n_punctuation"]]
    shares = [n / c["n_chars"] for n in counted]
    return distance([*shares, 1 - sum(shares[1:], shares[0])], list(CHARACTERS.values()))


def common_word_counts(text: Column, lang: Column) -> Column:
    """How often each group of common words of the language occurs; null for a
    language without a reference."""
    counts = F.lit(None).cast("array<int>")
    for name, groups in COMMON_WORDS.items():
        found = [F.regexp_count(text, F.lit(rf"(?<![^\s])(?i:{words.replace(' ', '|')})(?![^\s.,;:!?])"))
                 for words in groups]
        counts = F.when(lang == name, F.array(*found)).otherwise(counts)
    return counts


def word_distance(counts: Column, lang: Column, n_words: Column) -> Column:
    shares = [counts[i] / n_words for i in range(3)]
    shares.append(F.greatest(1 - shares[0] - shares[1] - shares[2], F.lit(0.0)))
    found = F.lit(None).cast("double")
    for name, groups in COMMON_WORDS.items():
        found = F.when(lang == name, distance(shares, [*groups.values(), 1 - sum(groups.values())])).otherwise(found)
    return found


def measure(documents: DataFrame) -> DataFrame:
    """Counts, distances and verdict for each document; a null text counts as empty.

    ``kept`` is false if a plain rule fails or a histogram lies too far from its
    reference.  Without a known language the words are not compared.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = documents.select("doc_id", "lang", text.alias("text")).select(
        "doc_id", "lang", F.length("text").alias("n_chars"),
        with_value(F.array_remove(F.split("text", f"{SPACE}+"), ""), lambda words: F.struct(
            F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"))).alias("words"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        with_value(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit("[0-9]")).alias("n_digits"),
        F.regexp_count("text", F.lit(r"""[.,;:!?'"()-]""")).alias("n_punctuation"),
        common_word_counts(F.col("text"), F.col("lang")).alias("common"),
    ).select("*", "words.*")
    columns = {name: F.col(name) for name in counted.columns}
    judged = counted.withColumns({
        "character_distance": F.when(F.col("n_chars") >= LEAST_CHARACTERS, character_distance(columns)),
        "word_distance": F.when(F.col("n_words") >= LEAST_PROSE_WORDS,
                                word_distance(columns["common"], columns["lang"], columns["n_words"])),
        "base_failed": (F.col("n_words") < LEAST_WORDS)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * round(100 * MOST_REPEATED))})
    like_prose = ((F.coalesce("character_distance", F.lit(0.0)) <= MOST_CHARACTER_DISTANCE)
                  & (F.coalesce("word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(c).cast("long") for c in counts], "base_failed",
                         (~F.col("base_failed") & like_prose).alias("kept"), "character_distance", "word_distance")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return measure(read(spark, root, "documents"))
