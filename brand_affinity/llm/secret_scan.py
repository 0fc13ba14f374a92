"""Secret scans: a random forest tells leaked credentials from harmless strings that look like them.

Findings are of three sorts: runs of at least `SHORTEST` ASCII letters, digits and
joining signs that are more than plain words; keys in an issuer's format, also inside
such a run; and whatever is given to a credential's name, with any characters in it and
at least `SHORTEST_GIVEN` of them. The forest sees a finding's length, how often its
characters change kind, how much of it dictionary words and word-like runs cover, the
path of its document, and the words before it. It is trained on labelled findings: those
that `known_kind` can label by a format of an issuer, by the credential they are given
to, or by the plain shape of a number, a date or words joined by signs. Only an issuer's
format makes a secret by itself; the forest decides everything else.

All steps are column functions and MLlib. At most about `max_labelled` findings of
each label are used for training; every document is scanned whole. Null and empty
texts hold no findings, repeated rows are scanned each on their own, and a table without
findings gives no rows. If one of the two labels is missing, all findings get the
other's score. Findings lie encrypted in the checkpoint folder; the key is never written there.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brand_affinity.llm.tables import Tables
from brand_affinity.operators.joins import checked_broadcast

SHORTEST, SHORTEST_GIVEN = 8, 4
MAX_LABELLED = 20_000
#: Documents whose secrets may be broadcast.
MAX_BROADCAST_DOCS = 1_000_000
#: Words that identifiers, file names and placeholders are made of.
DICTIONARY = (
    "account address admin alpha array article author backup beta block board build cache chapter class client code color column config content "
    "copy count data date default demo document draft dummy edition event example field figure file final first format group header home host "
    "image index input item label last level line link list local log mail main master menu message model name network node note number object "
    "order output page part phone photo port post price print process product project public query record release report request response result "
    "sample schema score section sequence series server service session size source stage start state status step style summary system table "
    "target task template test text thread time title total type update user value version video view volume week work year"
).split()
CREDENTIAL = "(?i)^(?:.*[_.-])?(?:pass(?:wd|word|phrase)?|pwd|secret|token|api_?key|key|auth|bearer|credentials?|access|private)$"
#: Formats that issuers document for their keys.
ISSUED = r"(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})"
ISSUED_INSIDE = rf"(?<![A-Za-z0-9]){ISSUED}(?![A-Za-z0-9])"
#: Runs of key characters, runs of other letters, and the signs that give a value to a name.
WORDS = r"[A-Za-z0-9+/_.~-]+|[:=：＝]+|[^\s\p{P}\p{S}A-Za-z0-9]+"
#: Has a digit, a capital after a small letter, or more letters in a row than words have.
NO_PLAIN_WORD = r"[0-9]|[a-z][A-Z]|[A-Z]{16}|[A-Za-z]{25}"
_NAME = r"(?i:(passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key|credentials?|(?<![a-z])(?:pass|key|auth|bearer|access|private))(?:[_.-][a-z0-9_.-]{0,30}|[0-9]{1,3})?)"
_CJK = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\u3000-\u303F\uFF00-\uFFEF"
#: Name, what joins it to the value, and the value: in quotes, or up to a space or CJK text. Without a joining sign or verb, plain words are no values.
GIVEN = (
    _NAME + r"[\"'`”’\]]?(\s{0,9}(?:[:=：＝]{1,3}>?\s{0,9}|\s(?:is|was)\s{1,9})|\s{1,9}(?=[A-Za-z-]{0,99}[^\sA-Za-z,;.:!?)-]))"
    + rf"(\"[^\"\r\n]+\"|'[^'\r\n]+'|`[^`\r\n]+`|“[^”\r\n]+”|‘[^’\r\n]+’|[^\s{_CJK}]+|\S+)"
)
#: Values that only name where the secret is, or stand for one.
REFERENCE = r"(?i)^(?:[$<%{].*|[a-z_][a-z0-9_.]*[(\[].*|[a-z_]+\.[a-z_.]+|.*(?:example|changeme|placeholder|xxxx|1234567).*)$"
PLAIN = r"^(?:[\d.,/_-]+|(?i:[a-z]+\d{1,4}|\d{1,4}[a-z]+|v?\d+(?:\.\d+)+[a-z]?\d*|.*(?:example|changeme|placeholder|xxxx|1234567).*))$"
#: Words and short numbers joined by signs, as in names and compound words; passphrases have at least four.
JOINED_WORDS = r"^(?i:[a-z]+|\d{1,4})(?:[-_./ ](?i:[a-z]+|\d{1,4}))*$"
PASSPHRASE = r"^[A-Za-z]+(?:[-_./ ][A-Za-z]+){3,}$"
PASSWORD = "(?i)pass(?:wd|word|phrase)?|pwd"
FEATURES = ["length", "changes", "digits", "upper", "distinct", "covered", "path_is_test", "path_is_config", "credential_before", "password_before", "given_by_sign", "word_before", "word_like", "parts"]


def findings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """(doc id, path, finding, before_1, before_2, given): every candidate with the two words before it, and whether a sign gives it to the first."""
    text = F.col(text_col)
    rows = documents.where(F.length(text) >= SHORTEST_GIVEN).select(
        F.col(id_col),
        F.col(path_col).cast("string").alias("path"),
        F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)).alias("words"),
        F.regexp_extract_all(text, F.lit(GIVEN), F.lit(0)).alias("values"),
    )
    trimmed = lambda w: F.regexp_replace(w, r"^[./+~-]+|[./+~-]+$", "")
    is_run = lambda w: w.rlike(rf"^[A-Za-z0-9+/_.~-]{{{SHORTEST},}}$") & w.rlike(NO_PLAIN_WORD)
    word = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    found = lambda f, one, two, given: F.struct(f.alias("finding"), one.alias("before_1"), two.alias("before_2"), given.alias("given"))

    def in_run(w: Column, i: Column) -> Column:
        sign = word(i - 1).rlike("^[:=：＝]")
        one, two = F.when(sign, word(i - 2)).otherwise(word(i - 1)), F.when(sign, word(i - 3)).otherwise(word(i - 2))
        parts = F.array_distinct(F.concat(F.array(trimmed(w)), F.regexp_extract_all(w, F.lit(ISSUED_INSIDE), F.lit(0))))
        return F.when(is_run(w), F.transform(parts, lambda f: found(f, one, two, sign)))

    def value(v: Column) -> Column:
        part = lambda k: F.regexp_extract(v, GIVEN, k)
        bare = F.regexp_replace(part(3), r"^[\"'`“‘]+|[\"'`”’,;.)\]}>]+$", "")
        return found(bare, part(1), F.lit(""), part(2).rlike("[:=：＝]"))

    runs = F.flatten(F.filter(F.transform("words", in_run), lambda f: f.isNotNull()))
    values = F.filter(F.transform("values", value), lambda f: ~is_run(f["finding"]))  # the others are among the runs
    return rows.select(id_col, "path", F.inline(F.filter(F.concat(runs, values), lambda f: F.length(f["finding"]) >= SHORTEST_GIVEN)))


def with_features(found: DataFrame) -> DataFrame:
    f, n = F.col("finding"), F.length("finding").cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(f, "[0-9]", "0"), "[A-Z]", "A"), "[a-z]", "a")
    count = lambda s, pattern: F.regexp_count(s, F.lit(pattern))
    path = F.coalesce(F.col("path"), F.lit(""))
    flag = lambda c: c.cast("double")
    return found.withColumns({
        "length": n,
        "changes": (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / n,
        "digits": count(f, "[0-9]") / n,
        "upper": count(f, "[A-Z]") / n,
        "distinct": F.size(F.array_distinct(F.split(f, ""))) / n,
        "covered": 1 - F.length(F.regexp_replace(F.lower(f), "|".join(DICTIONARY), "")) / n,
        "path_is_test": flag(path.rlike("(?i)test|spec|example|sample|fixture|docs?/")),
        "path_is_config": flag(path.rlike(r"(?i)\.(?:env|ya?ml|ini|toml|cfg|conf|properties|tf)$|config|deploy")),
        "credential_before": flag(F.col("before_1").rlike(CREDENTIAL) | F.col("before_2").rlike(CREDENTIAL)),
        "password_before": flag(F.col("before_1").rlike(PASSWORD)),
        "given_by_sign": flag(F.col("given")),
        "word_like": 1 - F.length(F.regexp_replace(f, "[A-Za-z][a-z]{2,}", "")) / n,
        "parts": flag(count(f, "[-_./ ]")),
        "word_before": flag(F.col("before_1").rlike("^[\\p{L}.]+$")),
    })


def known_kind() -> Column:
    """1.0 for a finding in an issuer's format or a mixed value of a credential, 0.0 for plain numbers, joined words, references and the like, else null."""
    f, given = F.col("finding"), F.col("given")
    password, mixed = F.col("before_1").rlike(PASSWORD), f.rlike("[A-Za-z]") & f.rlike("[^A-Za-z]")
    named = F.col("before_1").rlike(CREDENTIAL) & mixed & f.rlike("[0-9]")
    kind = F.when(f.rlike(f"^{ISSUED}$"), 1.0).when(f.rlike(REFERENCE), 0.0).when(password & given & f.rlike(PASSPHRASE), 1.0)
    kind = kind.when(f.rlike(JOINED_WORDS), 0.0).when(password & given & mixed, 1.0).when(f.rlike(PLAIN), 0.0)
    return kind.when(named & ((F.length(f) >= 12) | (password & f.rlike("[^A-Za-z0-9]"))), 1.0)


def train(labelled: DataFrame, max_labelled: int = MAX_LABELLED):
    """A forest from findings with features and a `label` of 0.0 or 1.0; a constant score if one label is missing."""
    counts = {r["label"]: r["count"] for r in labelled.where("label is not null").groupBy("label").count().collect()}
    if len(counts) < 2:
        return float(next(iter(counts), 0.0))
    share = F.when(F.col("label") == 1, max_labelled / counts[1.0]).otherwise(max_labelled / counts[0.0])
    some = labelled.where("label is not null").where(F.rand(7) < share)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(some).select("features", "label")
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, featureSubsetStrategy="onethird").fit(assembled)


def score(found: DataFrame, model) -> DataFrame:
    """`found` with `score`, the forest's probability that the finding is a secret."""
    if isinstance(model, float):
        return found.withColumn("score", F.lit(model))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)
    return model.transform(assembled).withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def scan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per finding: doc id, path, finding, before_1, before_2, score, is_secret."""
    found = with_features(findings(documents, id_col, text_col, path_col)).withColumn("label", known_kind())
    key, strings = F.lit(token_hex(16)), ("finding", "before_1", "before_2")
    hidden = found.withColumns({c: F.aes_encrypt(c, key) for c in strings})
    found = Tables(documents.sparkSession, "findings").save(hidden)  # the texts are read once, however often the forest needs its rows
    found = found.withColumns({c: F.aes_decrypt(c, key).cast("string") for c in strings})
    scored = score(found, train(found)).withColumn("score", F.when(F.col("finding").rlike(f"^{ISSUED}$"), 1.0).otherwise(F.col("score")))
    return scored.select(id_col, "path", "finding", "before_1", "before_2", "score", (F.col("score") > 0.5).alias("is_secret"))


def redact(documents: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """`documents` with every secret of their own replaced by `mark`; `secrets` has (doc id, finding).

    Few documents hold secrets. While these fit a broadcast, the texts stay where they are.
    """
    own = secrets.groupBy(F.col(id_col).alias("secret_doc")).agg(F.collect_set("finding").alias("secret_findings"))
    own, _ = checked_broadcast(own, MAX_BROADCAST_DOCS)
    longest_first = F.array_sort("secret_findings", lambda a, b: F.length(b) - F.length(a))
    text = F.aggregate(F.coalesce(longest_first, F.array().cast("array<string>")), F.col(text_col), lambda t, s: F.replace(t, s, F.lit(mark)))
    return documents.join(own, F.col(id_col) == F.col("secret_doc"), "left").withColumn(text_col, text).drop("secret_doc", "secret_findings")
