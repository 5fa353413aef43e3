"""Secrets in documents, with examples told apart from live credentials.

Patterns find candidates in each text. What a candidate is worth shows only in
the corpus: a key that several owners have in their repositories is a copied example, one
that a single owner has looks live. So the hashes of all candidates are
counted by distinct repositories and owners. Long mixed strings that no pattern
names are reported only if this count says that they belong to one owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.functions.projection import let
from riskatlas.llm.storage import stored

#: Kind, pattern, group that holds the secret, its least length. The last kind depends on the corpus.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("mixed", r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{24,}", 0, 24),
]
SPAN = "struct<start: bigint, kind: int, stop: bigint, secret: bigint>"


def spans(text: Column, kind: int) -> Column:
    """Matches of one kind as ``SPAN`` structs, ends exclusive, in code points.

    Splitting a text at a pattern gives what lies between the matches, so the lengths
    of both, added up in turn, are the positions.
    """
    _, pattern, group, least = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.arrays_zip(F.split(text, pattern, -1).alias("before"), matches.alias("match"), secrets.alias("secret"))
    start = lambda state, x: state["upto"] + F.length(x["before"])
    one = lambda state, x: F.struct(start(state, x).cast("long").alias("start"), F.lit(kind).alias("kind"),
                                    (start(state, x) + F.length(x["match"])).cast("long").alias("stop"), F.xxhash64(x["secret"]).alias("secret"))
    step = lambda state, x: F.struct(
        (start(state, x) + F.coalesce(F.length(x["match"]), F.lit(0))).cast("long").alias("upto"),
        F.when(F.length(x["secret"]) >= least, F.concat(state["found"], F.array(one(state, x)))).otherwise(state["found"]).alias("found"))
    none = F.array().cast(f"array<{SPAN}>")
    begin = F.lit(0).cast("long")

    def located(found: Column) -> Column:
        """Adding to an array copies it. So matches are added up in blocks of about the square root
        of their number, and then the blocks."""
        size = F.ceil(F.sqrt(F.size(found))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(found), size), lambda first: F.aggregate(
            F.slice(found, first, size), F.struct(begin.alias("upto"), none.alias("found")), step))
        placed = F.aggregate(blocks, F.struct(begin.alias("upto"), F.array().cast(f"array<struct<upto: bigint, found: array<{SPAN}>>>").alias("blocks")), lambda state, b: F.struct(
            (state["upto"] + b["upto"]).alias("upto"), F.concat(state["blocks"], F.array(F.struct(state["upto"].alias("upto"), b["found"].alias("found")))).alias("blocks")))
        moved = lambda b: F.transform(b["found"], lambda s: F.struct(
            (s["start"] + b["upto"]).alias("start"), s["kind"].alias("kind"), (s["stop"] + b["upto"]).alias("stop"), s["secret"].alias("secret")))
        return F.flatten(F.transform(placed["blocks"], moved))

    return F.when(text.rlike(pattern), let(found, located)).otherwise(none)


def listed(found: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def ownership(candidates: DataFrame) -> DataFrame:
    """``secret, n_repositories, n_owners`` from rows of ``secret, repository, owner``.
    Repeated rows are merged before they are counted, so a string that is everywhere stays cheap."""
    pairs = candidates.distinct()
    owners = pairs.select("secret", "owner").distinct().groupBy("secret").agg(F.count("*").alias("n_owners"))
    return pairs.select("secret", "repository").distinct().groupBy("secret").agg(F.count("*").alias("n_repositories")).join(owners, "secret")


def secret_spans(docs: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """For each row of ``docs`` (``doc_id, text`` and the two named columns; others are
    ignored): ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_copied``.

    ``base_sha256`` is the hash of the list of all spans whose kind doesn't depend on the
    corpus; ``spans`` has these and the mixed strings of one owner. ``n_live`` counts the
    spans whose secret one owner has, ``n_copied`` those that several have. Null texts
    are empty; a null repository or owner counts as one of its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    unnamed = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("\0"))
    own = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), unnamed(repository).alias("repository"), unnamed(owner).alias("owner"),
                      F.concat(*[spans(text, k) for k in range(3)]).alias("base"), spans(text, 3).alias("mixed"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    own = stored(own.withColumn("mixed", F.filter("mixed", apart)))

    every = own.select("row", "repository", "owner", F.explode(F.concat("base", "mixed")).alias("span"))
    owners = ownership(every.select("span.secret", "repository", "owner"))
    judged = (every.select("row", "span", "span.secret").distinct().join(owners, "secret").groupBy("row")
              .agg(F.collect_list(F.when((F.col("span.kind") == 3) & (F.col("n_owners") == 1), F.col("span"))).alias("added"),
                   F.count_if((F.col("n_owners") == 1)).alias("n_live"),
                   F.count_if((F.col("n_owners") > 1) & (F.col("span.kind") < 3)).alias("n_copied")))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return (own.join(judged, "row", "left")
            .select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                    F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                    listed(F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>")))).alias("spans"),
                    F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_spans(spark.read.parquet(f"{folder}/documents.parquet"))
