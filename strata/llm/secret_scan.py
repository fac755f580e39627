"""Secrets in texts: candidates by shape, false findings removed by a random forest.

Any unbroken run of 16 or more letters, digits and the signs of common encodings that
mixes classes of characters is a candidate. So are, whatever their length and characters,
values assigned to the name of a credential and keys that begin like those of a known
service. Most are harmless: mail addresses, paths, checksums, long names. A random forest trained on labelled findings judges each by its
length, how often it changes between letters, digits and cases, how much of it common words
cover, whether it is part of a path or address, and the words beside it.

Candidates, features and scoring are DataFrame functions and MLlib, all on the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

RUN = r"[A-Za-z0-9+/_=\-.@]{16,}"
# Plain words have neither digits nor capitals inside.
MIXED = r"[0-9]|[a-z][A-Z]"

# A credential's name, as a whole or as a part of a longer one, and the sign that assigns to it.
ASSIGNED = (
    r"(?:(?i:token|secret|passw(?:or)?d|pwd|credential|api[_\-]?key)|(?<![A-Za-z])(?i:key|auth|bearer|private)|(?<=[a-z])Key)"
    r"s?(?![a-z])[\w.\-]*[\"'\]]*\s*[=:]+>?\s*"
)
# What stands before the name in the same run of characters.
_LEAD = r"[A-Za-z0-9+/_=\-.@]*?"
# A value ends with its quotes, or where the next name is assigned to.
_VALUE = r"""(?:"[^"]+"|'[^']+'|(?:(?![&;,]["']?\w+["']?[=:])\S)++)"""
KNOWN_KEY = (
    r"(?<![A-Za-z0-9])(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abeprs]-|[prs]k_(?:live|test)_|sk-|ya29\.|SG\.|hf_|npm_|pypi-)"
    r"[A-Za-z0-9+/_=\-.]+"
)
_FOUND = f"{_LEAD}{ASSIGNED}{_VALUE}|{KNOWN_KEY}|{RUN}"
# Any other name goes too if what it is assigned is long enough by itself.
_NAME = rf"^(?:{_LEAD}{ASSIGNED}|[A-Za-z_][\w.\-]*=(?=[^=].{{15}}))"

# Words that names, addresses and placeholders are made of.
COMMON_WORDS = (
    "example", "sample", "test", "mail", "http", "https", "www", "com", "org", "net", "html", "index",
    "user", "name", "file", "path", "image", "data", "version", "config", "default", "value", "the",
    "and", "ing", "ion", "ent", "str", "get", "set", "your", "here", "change", "this", "xxxx", "0000", "1234",
)
CREDENTIAL_WORDS = ("token", "secret", "password", "passwd", "pwd", "apikey", "api_key", "key", "credential", "auth", "bearer", "private")
IDENTIFIER_WORDS = ("sha", "sha1", "sha256", "md5", "checksum", "digest", "commit", "hash", "revision", "uuid", "etag", "integrity")

FEATURES = (
    "length", "class_changes", "case_changes", "digits", "variety", "covered",
    "in_address", "in_path", "assigned", "quoted", "near_credential", "near_identifier", "named", "known_key",
)


def candidates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Candidates in every text: ``key``, ``word`` (its place among the words between white
    space, from 0), ``candidate``, ``around`` (the whole word) and ``before`` and ``after``, the
    two words on each side. A word can hold several, but none runs over white space. Null and
    empty texts have none."""
    words = docs.select(F.col(key), F.split(F.col(text), r"\s+").alias("_words"))

    def beside(word: Column, *steps: int) -> Column:
        return F.concat_ws(" ", *(F.when(word + s >= 0, F.get("_words", word + s)) for s in steps))

    def named_before(word: Column, around: Column) -> Column:
        """Whether the words before assign this one to a credential, with or without the sign."""
        sign = beside(word, -1).rlike("[=:]>?$") & beside(word, -2, -1).rlike(ASSIGNED + "$")
        return sign | (around.rlike("^[=:]+>?[^=:>]") & F.concat(beside(word, -1), F.lit("=")).rlike(ASSIGNED + "$"))

    # Long words are picked inside the array, so that no row holds a whole text for each of its words.
    placed = F.transform("_words", lambda w, i: F.struct(i.alias("word"), w.alias("around")))
    long = F.filter(
        placed,
        lambda w: ((F.length(w["around"]) >= 16) & w["around"].rlike(MIXED))
        | (w["around"].rlike("[=:].") & w["around"].rlike(ASSIGNED + r"\S"))
        | w["around"].rlike(KNOWN_KEY)
        | named_before(w["word"], w["around"]),
    )
    known = F.transform(
        long,
        lambda w: F.struct(
            w["word"].alias("word"), w["around"].alias("around"),
            beside(w["word"], -2, -1).alias("before"), beside(w["word"], 1, 2).alias("after"),
            F.when(named_before(w["word"], w["around"]), F.concat(F.lit("key="), w["around"])).otherwise(w["around"]).alias("_scope"),
        ),
    )
    each = words.select(key, F.inline(known))
    found = each.select("*", F.explode(F.regexp_extract_all("_scope", F.lit(_FOUND), F.lit(0))).alias("_found"))
    value = F.regexp_replace("_found", _NAME, "")
    inside = F.regexp_extract(value, r"^([\"'])(.+)\1$", 2)
    bare = F.regexp_replace(value, r"^[\"'(\[{<]+|[\"',;)\]}>]+$", "")
    found = found.withColumn("candidate", F.when(inside != "", inside).otherwise(bare))
    wanted = F.col("candidate").rlike(MIXED) | F.col("_found").rlike(f"^(?:{_LEAD}{ASSIGNED}|{KNOWN_KEY})")
    return found.where((F.col("candidate") != "") & wanted).select(key, "word", "candidate", "around", "before", "after")


def _leading() -> Column:
    """What stands before a candidate: two words, and the beginning of its own."""
    around, value = F.col("around"), F.col("candidate")
    rest = F.length(F.call_function("substring_index", around, value, F.lit(-1))) + F.length(value)
    return F.concat_ws(" ", "before", F.substr(around, F.lit(1), F.length(around) - rest))


def assigned_to_credential() -> Column:
    """Whether a candidate is the value of a credential's name."""
    return _leading().rlike(ASSIGNED + "[\"']?$")


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's inputs to candidates."""
    value, around = F.col("candidate"), F.col("around")
    near = F.lower(F.concat_ws(" ", _leading(), "after"))
    length = F.length(value)

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def names(words: tuple[str, ...]) -> Column:
        return near.rlike(r"(?<![a-z])(" + "|".join(words) + r")(?![a-z])")

    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(COMMON_WORDS), ""))
    columns = {
        "length": length,
        "class_changes": (count(r"[A-Za-z](?=[0-9])") + count(r"[0-9](?=[A-Za-z])")) / length,
        "case_changes": count(r"[a-z](?=[A-Z])") / length,
        "digits": count(r"[0-9]") / length,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(64)),
        "covered": 1 - uncovered / length,
        "in_address": around.contains("@"),
        "in_path": around.rlike(r"://|^[./~]|/[^/]+/|\.[a-z]{2,4}$"),
        "assigned": _leading().rlike(r"[=:]\s*[\"']?$"),
        "quoted": around.rlike(r"^[^\"']*[\"'][^\"']+[\"']"),
        "near_credential": names(CREDENTIAL_WORDS),
        "near_identifier": names(IDENTIFIER_WORDS),
        "named": assigned_to_credential(),
        "known_key": value.rlike("^" + KNOWN_KEY),
    }
    return found.withColumns({f"_{name}": c.cast("double") for name, c in columns.items()})


def train(findings: DataFrame, *, label: str = "is_secret", max_rows: int = 20_000, trees: int = 40, seed: int = 7) -> PipelineModel | None:
    """A forest fitted to labelled findings: candidates with a 0/1 ``label``.

    At most ``max_rows`` findings are used, in an order that is the same on every run.
    Without findings of both labels there is nothing to learn, and no forest.
    """
    rows = findings.where(F.col(label).isNotNull()).withColumn("_label", F.col(label).cast("double"))
    rows = rows.orderBy(F.xxhash64("candidate", "before", "after"), "candidate").limit(max_rows)
    # Written once: the forest reads its rows several times, the texts only once.
    rows = stored(rows, "findings")
    if rows.select("_label").distinct().count() < 2:
        return None
    inputs = VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="_features", handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol="_label", featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw",
        predictionCol="_prediction", numTrees=trees, maxDepth=8, seed=seed,
    )
    ready = inputs.transform(with_features(rows)).select("_features", "_label")
    return PipelineModel([inputs, forest.fit(ready)])


def secrets(docs: DataFrame, model: PipelineModel | None, *, key: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Every candidate of every text: ``key``, ``word``, ``candidate``, ``score`` (0 to 1) and
    ``is_secret``, whether the score reaches ``threshold``. Without a model all candidates score 1. Repeated rows are reported each."""
    found = candidates(docs, key=key, text=text)
    if model is None:
        judged, score = found, F.lit(1.0)
    else:
        judged, score = model.transform(with_features(found)), vector_to_array("_probability")[1]
    return judged.select(key, "word", "candidate", score.alias("score")).withColumn(
        "is_secret", F.col("score") >= threshold
    )
