"""Finds leaked credentials in texts with built-in functions and a random forest.

Regular expressions propose candidates of four kinds: values assigned to a name
such as ``password`` or ``api_key``, passwords inside URLs, keys with a known
prefix, and long runs of key characters.  Most of these are identifiers,
checksums, numbers or ordinary words, so a random forest trained on labelled
findings removes them.  It sees the candidate's length, how often the character
class changes, how much of it dictionary words cover, the words before it and
the path of its source.

A password made of lower-case letters alone looks like any word and is not
reported.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.spans import CONTEXT_CHARS, matches
from eventlens.llm.text_blocks import quoted
from eventlens.sources.tables import read_table

SECRET_WORD = (r"(?i:token|secret|passw(?:or)?d|passwd|pwd|api[_ -]?key|access[_ -]?key|private[_ -]?key|"
               r"auth(?!or(?!iz))|bearer|credential)")
ASSIGNMENT = SECRET_WORD + r"[A-Za-z0-9_-]{0,20}[\"'`]?\s{0,3}[:=]>?\s{0,3}"
IN_URL = r"://[^\s/:@\"'?#]{0,100}+:(?=[^\s/@\"']{6,200}@)"
KEY_PREFIX = (r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|sk-|npm_|hf_|"
              r"eyJ[A-Za-z0-9_-]{8,}\.eyJ)")
RUN = r"[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=\"'`-]))?+(?![\"'`]?\s{0,3}=)"

#: Each candidate may start with the name or address before the value, which ``LEAD`` matches.
CANDIDATE = "|".join([
    ASSIGNMENT + r"(?:[\"'`][^\s\"'`]{8,}|[^\s\"'`,;]{7,}[^\s\"'`,;:.)\]}>])",
    IN_URL + r"[^\s/@\"']+",
    r"(?<![A-Za-z0-9+/_-])" + KEY_PREFIX + r"[A-Za-z0-9_.-]{11,}[A-Za-z0-9_-]",
    r"(?<![A-Za-z0-9+/_-])(?:(?<=[=\"'`])|(?=[A-Za-z+/_-]*+[0-9]))" + RUN])
LEAD = rf"^(?:{ASSIGNMENT}[\"'`]?|://[^\s/:@]*+:)(?=.{{6}})"

DICTIONARY = ("access account address admin api app article asset auth backup base bucket build cache client "
              "cluster code color config content control data date default demo device document download error "
              "event example factory file final font group handler header image index info input item key label "
              "layout license link list local manager media message method model module name network node number "
              "object option order output package page param path player private product profile project public "
              "query record release report request resource response result root sample schema screen script "
              "secret section server service session setting source stage state static status storage stream "
              "string style system table target task template test text theme thread time title token type "
              "update upload user value version video view web widget window word").split()

NEAR_OTHER = r"(?i)(?<![a-z])(?:commit|revision|sha-?\d*|md5|checksum|digest|uuid|guid|etag|order|invoice|phone|card|isbn|serial|id)\b"
ASSIGNED = r"[:=]>?\s*[\"'`]?$"
ENVIRONMENT = r"(?<![A-Za-z0-9_])[A-Z][A-Z0-9_]{2,}=[\"'`]?$"
REFERENCE = r"^(?:[$%]?[{<(\[]|\$[A-Za-z_]|[A-Za-z_.]+[(\[]|https?:|[*.xX-]+$)"
TRIAL_PATH = r"(?i)(?:test|example|sample|fixture|mock|docs?)(?:[/._-]|$)"

FEATURES = ["length", "changes", "digits", "distinct", "signs", "capitals", "hex", "covered", "near_secret",
            "near_other", "assigned", "environment", "in_url", "prefixed", "reference", "trial_path"]


def with_features(findings: DataFrame) -> DataFrame:
    """Findings ``(value, before, path)`` with the columns of ``FEATURES``."""
    value, before = F.col("value"), F.coalesce("before", F.lit(""))
    size = F.length(value)
    runs = F.length(F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x"))
    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    share = lambda signs: F.length(F.regexp_replace(value, f"[^{signs}]", "")) / size
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return findings.withColumns({
        "length": F.log2(size), "changes": runs / size,
        "digits": share("0-9"), "capitals": share("A-Z"),
        "signs": F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")) / size,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(40)),
        "hex": flag(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$") & value.rlike("(?i)[a-f]")),
        "covered": (size - uncovered) / size,
        "near_secret": flag(before.rlike(SECRET_WORD)), "near_other": flag(before.rlike(NEAR_OTHER)),
        "assigned": flag(before.rlike(ASSIGNED)), "environment": flag(before.rlike(ENVIRONMENT)),
        "in_url": flag(before.rlike(r"://[^\s/:@]*:$")), "prefixed": flag(value.rlike("^" + KEY_PREFIX)),
        "reference": flag(value.rlike(REFERENCE)), "trial_path": flag(F.col("path").rlike(TRIAL_PATH))})


def invented_findings(spark: SparkSession, rows: int = 12000, seed: int = 7) -> DataFrame:
    """Labelled findings for training: ``rows`` invented candidates with their context.

    Half are credentials of common shapes: after a secret word, in a URL, in an
    environment variable, or with a known prefix anywhere.  The others are
    checksums, numbers, identifiers, placeholders and file names anywhere, and
    ordinary words and references after a secret word.  All values are made up
    from hashes of the row number, so equal arguments give equal rows.
    """
    def part(name: str) -> Column:
        return F.sha2(F.concat_ws(":", "id", F.lit(f"{seed}-{name}")), 256)

    def number(name: str, below: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(f"{seed}-{name}")), F.lit(below)).cast("int")

    def one_of(name: str, choices: list[Column]) -> Column:
        return F.element_at(F.array(*choices), number(name, len(choices)) + 1)

    def pick(name: str, choices: list[str]) -> Column:
        return one_of(name, [F.lit(choice) for choice in choices])

    def word(name: str) -> Column:
        return pick(name, DICTIONARY)

    steps: list[tuple[str, Column]] = []

    def computed_once(name: str, value: Column) -> Column:
        steps.append((name, value))
        return F.col(name)

    def case(value: Column, before: Column) -> Column:
        return F.struct(value.alias("value"), F.concat(F.lit("some words "), before).alias("before"))

    random64 = F.translate(F.base64(F.unhex(part("b"))), "=", "")
    letters = computed_once("letters", F.concat(*[F.regexp_replace(F.base64(F.unhex(part(n))), "[^A-Za-z]", "") for n in ("l1", "l2")]))
    size = 20 + number("size", 21)
    hexes = computed_once("hexes", F.substring(part("h"), F.lit(1), one_of("hex", [F.lit(n) for n in (32, 40, 40, 64)])))
    digits = computed_once("digits", F.substring(F.translate(part("n"), "abcdef", "135790"), F.lit(1), 8 + number("digits", 13)))
    key = computed_once("key", one_of("key", [hexes, F.substring(random64, F.lit(1), size), F.substring(letters, F.lit(1), size)]))
    prefixed = one_of("prefixed", [
        F.concat(pick("mark", ["sk_live_", "sk_test_", "ghp_", "gho_", "glpat-", "xoxb-", "npm_", "hf_", "sk-", "AIza"]), key),
        F.concat(pick("cloud", ["AKIA", "ASIA"]), F.upper(F.substring(letters, F.lit(1), F.lit(16))))])
    syllables = computed_once("syllables", F.concat(*[pick(f"s{i}", "ba cor di fen gu hal ki lo mer nu pol ri sta tor ve wu".split()) for i in range(3)]))
    sign = pick("mark2", list("!$#@%&*-_.?"))
    password = computed_once("password", one_of("password", [
        F.concat(syllables, (1900 + number("year", 140)).cast("string")),
        F.concat(F.initcap(syllables), sign, number("tail", 9999).cast("string")),
        F.concat(F.translate(F.initcap(syllables), "aeio", "4310"), sign, number("tail", 99).cast("string")),
        F.concat(F.substring(random64, F.lit(1), 4 + number("p1", 6)), sign, F.substring(part("p"), F.lit(1), F.lit(5)))]))
    name = pick("name", ["token", "secret", "password", "api_key", "auth", "bearer", "private_key", "credential", "TOKEN",
                         "PASSWORD", "client_secret", "access_key"])
    named = computed_once("named", F.concat(name, pick("sign", [' = "', "=", ": ", ": '", '="', '": "'])))
    spoken = F.concat(name, F.lit(" "))
    variable = computed_once("variable", F.concat(pick("export", ["export ", "", "set "]), F.upper(syllables), pick("v", ["=", '="'])))
    address = F.concat(pick("scheme", ["postgres", "mysql", "https", "redis", "amqp"]), F.lit("://"), word("user"), F.lit(":"))
    other = computed_once("other", pick("other", ["commit ", "sha256: ", "md5=", "uuid=", "order ", "id: ", "see ", "the ", "and ", "etag: \"", "file ",
                           ", ", "", "COMMIT=", "BUILD_ID=", "SHA256=", "revision = \"", "name=\"", "href=\""]))
    anywhere = computed_once("anywhere", F.concat(F.when(number("bait", 12) == 0, F.lit("token ")).otherwise(""), other))
    secret = one_of("secret", [case(key, named), case(key, named), case(key, spoken), case(password, named), case(password, named),
                               case(one_of("in_url", [password, key]), address), case(key, variable),
                               case(prefixed, one_of("place", [anywhere, named, variable]))])
    joined = computed_once("joined", F.concat(F.initcap(word("w1")), F.initcap(word("w2")), F.initcap(word("w3")), F.initcap(word("w4"))))
    snake = computed_once("snake", F.concat_ws("_", word("v1"), word("v2"), word("v3")))
    path = computed_once("path", F.concat(F.lit("/"), word("p1"), F.lit("/"), word("p2"), F.lit("/"), word("p3")))
    count = number("count", 999).cast("string")
    uuid = F.concat_ws("-", *[F.substring(part("u"), at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    common = computed_once("common", one_of("common", [
        F.concat(syllables, pick("ending", ["en", "lich", "mente", "ing", "tion"])), F.concat(syllables, F.lit("-"), word("c1")),
        snake, joined, F.concat_ws(".", word("v1"), word("v2"), word("v3")), digits, path]))
    reference = computed_once("reference", one_of("reference", [
        F.concat(F.lit("${"), F.upper(snake), F.lit("}")), F.concat(F.lit("{{"), snake, F.lit("}}")), F.concat(F.lit("<your-"), word("r1"), F.lit(">")),
        F.concat(word("r1"), F.lit("."), word("r2"), F.lit("(")), F.repeat(pick("star", ["*", "x", "."]), 8 + number("stars", 9)),
        F.concat(F.lit("https://"), word("r1"), F.lit(".org/"), word("r2"))]))
    plain = one_of("plain", [
        case(hexes, other), case(hexes, other), case(digits, anywhere), case(uuid, anywhere), case(F.concat(joined, count), anywhere),
        case(F.concat_ws("_", snake, count), anywhere), case(F.concat(path, count), anywhere),
        case(F.concat(F.repeat(pick("x", ["x", "X", "0", "1234"]), 10), F.lit("0123456789")), one_of("xs", [anywhere, named])),
        case(common, named), case(common, named), case(reference, named), case(joined, variable)])
    labelled = F.col("id") % 2
    parts = spark.range(rows)
    for step in steps:
        parts = parts.withColumn(*step)
    return (parts.withColumn("secret", labelled.cast("double"))
            .withColumn("case", F.when(labelled == 1, secret).otherwise(plain))
            .select("secret", "case.value", "case.before",
                    F.when(number("trial", 10) < F.when(labelled == 1, 1).otherwise(4), F.lit("app/tests/fixture.py"))
                    .otherwise(F.lit("app/settings.py")).alias("path")))


def train_filter(findings: DataFrame, trees: int = 30, depth: int = 10, seed: int = 7) -> PipelineModel:
    """A random forest over labelled findings ``(value, before, path, secret)``; ``secret`` is 0 or 1."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed),
    ]).fit(with_features(findings))


def without_lead(found: DataFrame) -> DataFrame:
    """Matches of ``CANDIDATE`` cut down to their values; the name before a value moves to ``before``."""
    lead = F.length("lead")
    return (found.withColumn("lead", F.regexp_extract("value", LEAD, 0))
            .withColumns({"start": F.col("start") + lead, "value": F.substring("value", lead + 1, F.length("value")),
                          "before": F.right(F.concat("before", "lead"), F.lit(CONTEXT_CHARS))}).drop("lead"))


def find_secrets(docs: DataFrame, model: PipelineModel, doc_id: str = "doc_id", text: str = "text",
                 path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """One row per credential found in the whole texts of ``docs``.

    Columns: the document's id, ``start`` and ``end`` in code points (the end
    exclusive), ``value`` and the forest's ``probability``, at least
    ``threshold``.  ``path`` names a column with the source's path, if there is
    one.  Null and empty texts give no rows.  Each repeated row gives its own.
    """
    proposed = (docs.select(F.col(quoted(doc_id)).alias("doc"), F.explode(matches(F.col(quoted(text)), CANDIDATE)).alias("m"),
                            (F.col(quoted(path)) if path else F.lit("")).alias("path"))
                .select("doc", "m.*", "path"))
    scored = model.transform(with_features(without_lead(proposed)))
    return (scored.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= threshold)
            .select(F.col("doc").alias(doc_id), "start", "end", "value", F.round("score", 4).alias("probability")))


def document_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, probability and hash of every credential in the documents; the values stay out of the result."""
    model = train_filter(invented_findings(spark))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return find_secrets(docs, model, path="source").select(
        "doc_id", "start", "end", "probability", F.sha2("value", 256).alias("value_sha256"))
