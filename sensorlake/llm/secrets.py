"""Secrets in text, told apart by who holds them.

Patterns find candidates.  How many repositories and owners hold the same candidate is
counted over the whole corpus: one that many owners share is an example copied from a
manual, one that a single owner holds may be a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.prose_quality import with_value
from sensorlake.llm.tables import keep, read

# kind: (pattern, group that holds the secret, least length of the secret)
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
    "forge": ("gh[opsu]_[A-Za-z0-9]{36,}", 0, 40),
    "webtoken": (r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 32),
    "pem": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 60),
}
BASE_KINDS = ["assign", "access", "hex"]
SPANS = "array<struct<start: int, kind_order: int, kind: string, end: int, secret: bigint, varied: boolean>>"
# From so many owners on, a secret counts as a copied example.
EXAMPLE_OWNERS = 3
# Fewer different characters than this look like a placeholder.
LIVE_CHARACTERS = 8


def spans_of(text: Column, kind: str) -> Column:
    """Matches of one kind, leftmost first and apart, counted in characters.

    Splitting at the pattern gives the text between the matches, whose lengths place them.
    """
    pattern, group, least = KINDS[kind]
    order = list(KINDS).index(kind)
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(seen: Column, item: Column) -> Column:
        start = seen["at"] + item["gap"]
        end = start + F.length(item["match"])
        secret = F.regexp_extract(item["match"], pattern, group) if group else item["match"]
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.xxhash64(secret).alias("secret"),
                        (F.size(F.array_distinct(F.split(secret, ""))) >= LIVE_CHARACTERS).alias("varied"))
        added = F.when(F.length(secret) >= least, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        # The last gap has no match behind it.
        return F.when(item["match"].isNull(), seen).otherwise(F.struct(end.alias("at"), added.cast(SPANS).alias("spans")))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(found, nothing, step, lambda seen: seen["spans"])).otherwise(
        F.array().cast(SPANS))


def find_secrets(text: Column) -> Column:
    """All candidates by start, then in the order of KINDS; none in a null text."""
    return with_value(F.coalesce(text, F.lit("")),
                      lambda whole: F.array_sort(F.concat(*[spans_of(whole, kind) for kind in KINDS])))


def ownership(candidates: DataFrame) -> DataFrame:
    """(secret, repositories, owners) from rows of secret, repository and owner.

    Each step counts within tasks first, so a secret copied millions of times reaches
    the shuffle as a few rows for each task.
    """
    return (candidates.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))


def scan(documents: DataFrame, repository: str, owner: str) -> DataFrame:
    """(doc_id, found, n_live, n_examples) for each document: its candidates, how many
    look live and how many are copied examples.

    ``repository`` and ``owner`` name the columns that say where a document comes from;
    a null counts as one repository or owner of its own.
    """
    found = keep(documents.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                                  F.monotonically_increasing_id().alias("row"), find_secrets(F.col("text")).alias("found")),
                 "secrets")
    candidates = found.select("row", "repository", "owner", F.explode("found").alias("span")).select(
        "row", "repository", "owner", "span.secret", "span.varied")
    example = F.col("owners") >= EXAMPLE_OWNERS
    judged = candidates.join(ownership(candidates), "secret").groupBy("row").agg(
        F.count_if(~example & F.col("varied")).alias("n_live"), F.count_if(example).alias("n_examples"))
    return found.join(judged, "row", "left").select("doc_id", "found", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_examples")])


def number_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document.  Each document is taken as a repository and its
    source as the owner."""
    found = scan(read(spark, root, "documents"), "doc_id", "source")
    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id", *[number_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"), "n_live", "n_examples")
