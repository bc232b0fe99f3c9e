r"""Secrets in texts: passwords, access keys, digests and other random tokens.

Three kinds are known by their form: values assigned to a name such as
``password``, access keys that start with AKIA, and long hexadecimal strings.
Any other token of ``MIN_TOKEN`` characters or more is a secret if its
characters are as random as those of a key.  Each such token's encoding is the
smallest alphabet that holds it, and three tests must all speak against written
language or numbering:

* *Uniformity*, as in a chi-squared test: language draws on few characters of
  the alphabet (about fifteen of them, evenly), so more pairs are equal.
* *Runs*: in language, upper case, lower case, digits and signs seldom alternate.
* *Serial correlation*: counting and keyboard orders put neighbours of the
  alphabet side by side.

Each gives the probability that an ordinary token of the same length looks so
random; the largest of them counts.  Short tokens can't reach small values.  The
tokens of one encoding and length class are judged together, so that at most
``FALSE_SHARE`` of those reported are expected to be ordinary
(Benjamini-Hochberg).  Everything runs in Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import materialize

ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE = 8  # characters of an assigned value
MIN_TOKEN = 16
FALSE_SHARE = 0.01

# Kinds in the order in which spans with the same start are listed.  The last pattern finds candidates only.
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
    "random": rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_TOKEN},}}",
}
KINDS = list(PATTERNS)

_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/-_"
_CLASSES = "A" * 26 + "a" * 26 + "9" * 10 + "----"
LANGUAGE_CHARACTERS = 15  # characters that language uses, if it used all equally often
LANGUAGE_CHANGES = 0.15  # how often the class of character changes in names and compound words
ORDERED = 0.7  # serial correlation of counting and keyboard orders
_STEPS = 10  # classes of probabilities for each factor of e


def _matches(pattern: str) -> Column:
    """Matches in ``text``: (skip: characters since the last match, match)."""
    between = F.split("text", pattern, -1)
    pairs = lambda found: F.zip_with(
        found, F.slice(between, F.lit(1), F.size(found)), lambda m, b: F.struct(F.length(b).alias("skip"), m.alias("match"))
    )
    # The one-element array binds the matches to a name, so that they are searched only once.
    return F.transform(F.array(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))), lambda m: F.when(F.size(m) > 0, pairs(m)))[0]


def _below(z: Column) -> Column:
    """Normal distribution function, by its logistic approximation."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def with_randomness(tokens: DataFrame) -> DataFrame:
    """Add ``encoding`` (size of the alphabet, null for plain numbers) and ``chance``
    (probability that an ordinary token looks as random) to rows with ``match``."""
    token, n = F.col("match"), F.length("match").cast("double")
    encoding = (
        F.when(token.rlike(r"^[0-9]+\z"), None)
        .when(token.rlike(r"^([0-9a-f]+|[0-9A-F]+)\z"), 16)
        .when(token.rlike(r"^[A-Z2-7]+\z"), 32)
        .when(token.rlike(r"^([0-9a-z]+|[0-9A-Z]+)\z"), 36)
        .otherwise(64)
    )
    characters = F.split("match", "")
    values = F.transform(characters, lambda c: F.instr(F.lit(_ALPHABET), c).cast("double"))
    rows = tokens.select("*", encoding.alias("encoding"), characters.alias("_characters"), values.alias("_values"))

    times = F.transform(F.array_distinct("_characters"), lambda c: F.length("match") - F.length(F.replace(token, c, F.lit(""))))
    equal_pairs = F.aggregate(times, F.lit(0.0), lambda total, k: total + k * (k - 1.0) / 2)
    pairs, expected = n * (n - 1) / 2, 1 / F.least(F.col("encoding") / 2.0, F.lit(float(LANGUAGE_CHARACTERS)))
    uniform = _below((equal_pairs + 0.5 - pairs * expected) / F.sqrt(pairs * expected * (1 - expected)))

    changes = F.length(F.regexp_replace(F.translate(token, _ALPHABET, _CLASSES), r"(.)\1+", "$1")) - 1
    usual = (n - 1) * LANGUAGE_CHANGES
    mixed = _below((usual - changes + 0.5) / F.sqrt(usual * (1 - LANGUAGE_CHANGES)))

    total = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)
    others = F.length("match") - 1
    sums = rows.select(
        "*",
        uniform.alias("_uniform"),
        mixed.alias("_mixed"),
        (total("_values") / n).alias("_mean"),
        total(F.transform("_values", lambda v: v * v)).alias("_squares"),
        total(F.zip_with(F.slice("_values", F.lit(1), others), F.slice("_values", F.lit(2), others), lambda a, b: a * b)).alias("_products"),
    )
    mean, ends = F.col("_mean"), F.col("_values")[0] + F.element_at("_values", -1)
    spread = F.col("_squares") - n * mean * mean
    steps = F.col("_products") - mean * (2 * n * mean - ends) + (n - 1) * mean * mean
    correlation = F.least(F.when(spread > 1e-6, F.abs(steps / spread)).otherwise(1.0), F.lit(0.999))
    unordered = _below((F.atanh(correlation) - F.atanh(F.lit(ORDERED))) * F.sqrt(n - 3))
    return sums.select(*tokens.columns, "encoding", F.greatest("_uniform", "_mixed", unordered).alias("chance"))


def discoveries(tokens: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """The rows of ``tokens`` (encoding, chance, match) that are random beyond doubt.

    Chances are counted in classes, so the limits come from a table whose size
    depends on the number of encodings and classes only, not on the tokens.
    """
    rows = tokens.where("encoding IS NOT NULL").select(
        "*", F.floor(F.log2(F.length("match"))).alias("size_class"), F.floor(-F.log("chance") * _STEPS).alias("rarity")
    )
    group = ["encoding", "size_class"]
    counts = rows.groupBy(*group, "rarity").count()
    rarer = Window.partitionBy(group).orderBy(F.desc("rarity"))
    ranked = counts.select(*group, "rarity", F.sum("count").over(rarer).alias("found"), F.sum("count").over(Window.partitionBy(group)).alias("all"))
    passed = F.exp(-F.col("rarity") / _STEPS) <= false_share * F.col("found") / F.col("all")
    limits = ranked.where(passed).groupBy(group).agg(F.min("rarity").alias("limit"))
    return rows.join(F.broadcast(limits), group).where(F.col("rarity") >= F.col("limit")).select(tokens.columns)


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row of ``documents``.

    ``spans`` lists kind (see ``KINDS``), start and end, in code points with end
    exclusive, by start and kind.  Matches of one kind don't overlap; those of
    different kinds may.  Null and empty texts have no spans.  Only doc_id and
    text are read; repeated and null ids give rows of their own.
    """
    found = [F.struct(F.lit(i).alias("kind"), _matches(p).alias("matches")) for i, p in enumerate(PATTERNS.values())]
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.array(*found).alias("found"))
    texts = materialize(texts, "secrets")  # small, and keeps the row numbers
    each = texts.select("row", F.inline("found")).select("row", "kind", F.posexplode("matches").alias("place", "at")).select("row", "kind", "place", "at.*")
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("skip") + F.length("match")).over(so_far)
    span = F.struct((F.col("end") - F.length("match")).alias("start"), "kind", "end").alias("span")

    known = each.where(F.col("kind") != KINDS.index("random")).select("row", "kind", "match", end.alias("end"))
    known = known.where((F.col("kind") != KINDS.index("assign")) | (F.length(F.regexp_extract("match", ASSIGNED, 2)) >= MIN_VALUE))
    # Tested where the texts table is read, not after the shuffle, whose few bytes may all come to one task.
    tested = with_randomness(each.where(F.col("kind") == KINDS.index("random")))
    random = discoveries(tested.select("row", "kind", "match", "encoding", "chance", end.alias("end")))
    listed = known.select("row", span).unionByName(random.select("row", span)).groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform("spans", lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return texts.join(listed, "row", "left").select("doc_id", F.coalesce(named, F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")).alias("spans"))
