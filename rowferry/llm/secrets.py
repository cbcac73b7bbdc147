"""Secret scan: a wide generator of key-like strings, and a random forest that removes its false positives.

Only formats that nothing but credentials have are certain. Whether any other string is a secret, also one that
is assigned to a credential's name, is for the forest to decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.sampling import bounded_sample
from rowferry.llm.spans import described, drawn, filled, quoted, random_forest, spans_in
from rowferry.session import materialize

MASK = "[secret]"

# Formats that only credentials have.
FORMATS = (r"(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35}"
           r"|sk_live_[A-Za-z0-9]{16,}+)(?![A-Za-z0-9])")
# The name of a credential with the sign that gives it a value, and the value's opening quote.
NAMED = (r"(?i:password|passwd|pwd|passphrase|secret|token|api[_ -]?key|access[_ -]?key|secret[_ -]?key|private[_ -]?key|credential)"
         r"(?i:s?)\\?[\x22\x27]? *(?:=>|:=|[=:]) *+(?:\\?[\x22\x27])?+")
# A quoted value ends at its quote. Others end at a blank, at an escaped quote, before the next assignment of a list
# (a=b&c=d), or before signs that close a sentence or bracket.
VALUE = (r"(?:(?<=[^\\]\x22)(?:[^\x22\\\n]|\\.)++(?=\x22)|(?<=[^\\]\x27)(?:[^\x27\\\n]|\\.)++(?=\x27)|(?![\x22\x27])"
         r"(?:(?!\\[\x22\x27]|[&;,][A-Za-z_]++[=:]|[.,;:)\]}>\x22\x27]{1,8}+(?:\s|\z))\S)++)")
# Credentials by their format, values by their name, and runs of 12 or more letters, digits and base64 signs that
# hold a digit. Runs stop before a name, so that its value is found whole.
RUN = rf"(?:\G|(?<![A-Za-z0-9_+/=-]))(?=[A-Za-z_+/=-]*+[0-9])(?:(?!{NAMED})[A-Za-z0-9_+/=-]){{12,}}+"
CANDIDATE = (rf"[0-9]|AKIA|xox|AIza|sk_live_|gh[pousr]_|{NAMED}", rf"{NAMED}{VALUE}|(?<![A-Za-z0-9]){FORMATS}|{RUN}")

WORD = r"^[A-Za-z]?[a-z]*$"
CERTAIN = f"x.match rlike {quoted(f'^{FORMATS}$')}"

# Words that stand for a value or go on with a sentence where a credential could stand.
COMMON = """a all an and any api application are args as at available be bool by can change code config count current data default
dummy each empty enter env environ environment example expired expires false field file first for from function generated get given
has header here hidden id if in input insert int invalid is it key kind last left length like long lost masked max me min missing
must my name needed never new next no none not null number object of old on only optional options or os our output page params
passwd password path placeholder please previous process provided redacted removed replace request required response return right
rotated sample secret self sent session set settings should size some stored str string tbd test text that the their then this to
todo token true type undefined unknown use used user username valid value was we when which will with wrong yes you your""".split()

# Examples: how a value is given to a credential's name, secrets as masks, and what else may stand in their place.
NAMES = ["password", "passwd", "pwd", "DB_PASSWORD", "secret", "client_secret", "token", "auth_token", "api_key", "access key", "credential"]
GIVEN = ["{n}={v}", "{n}: {v}", "{n} = {v}", "{n}=\"{v}\"", "{n} = '{v}'", "the {n} = {v} and more of it", "my {n}={v}, then", "call({n}={v})",
         "{n}: {v}\nuser: bob", "?{n}={v}&user=bob"]
SECRETS = ["~" * 8, "~" * 12, "~" * 20, "~" * 32, "^" * 32, "^" * 40, "^" * 19, "%%%%%%##", "%%%%%%#%%%", "%%%%%%%", "%%%%%%%%%", "@%%%%%%@%%%%@%%%%%%",
           "@%%%%%%##", "#" * 8, "#" * 14 + "%", "0" * 12 + "^" * 8, "0" * 18 + "#%", "%!%$%.%*%", "~~~.~~-~~", "~~~~~~-~~~~~~-~~~~~~", "% \\\"%\\\" %!"]
HARMLESS = ["os.environ['SECRET_KEY']", "os.getenv('TOKEN')", "process.env.TOKEN", "config.secret", "settings.API_KEY", "self.token", "get_token()",
            "read(path)", "${SECRET}", "$TOKEN", "<password>", "<your-token>", "{{ token }}", "********", "xxxxxxxx", "...", "N/A", "#", "##", "###", "####"]
PROSE = ["the {n}: {v} of it", "{n}: {v} and the rest", "no {n}: {v}, that is all", "The {n}: {v} with more"]
UNNAMED = ["order {v} was sent", "commit {v}", "see {v} there", "{v}", "### {v}"]
NUMBERS = ["#" * 12, "#" * 16, "^" * 40, "^" * 32, "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^", "~" * 16, "%%%%%%%%%%%%#", "20##-##-##-%%%%%%%"]

# What the forest sees of a finding x: the string, the text on both sides of it, and its document's path.
FEATURES = {
    "size": "length(x.match)",
    "digits": "length(regexp_replace(x.match, '[^0-9]', '')) / length(x.match)",
    "capitals": "length(regexp_replace(x.match, '[^A-Z]', '')) / length(x.match)",
    # Changes between letters, capitals and digits along the string: frequent in random strings only.
    "changes": "(size(split(x.match, '(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])')) - 1) / length(x.match)",
    "kinds": "size(array_distinct(split(x.match, '')))",
    # Share of the string in common words, which may be joined by signs or by a capital.
    "words": (f"aggregate(filter(split(x.match, '[^A-Za-z]+|(?<=[a-z])(?=[A-Z])'), w -> lower(w) in ({', '.join(map(quoted, COMMON))})), "
              "0, (sum, w) -> sum + length(w)) / length(x.match)"),
    "code": r"""int(x.match rlike '^[A-Za-z_]+[.(\\[]|^[$<{*]|[(\\[{]')""",
    "named": f"int(x.before rlike {quoted(f'{NAMED}$')})",
    "assigned": '''int(x.before rlike '[=:][ "\\u0027]*$')''',
    "quoted": '''int(x.after rlike '^["\\u0027]')''',
    "told": "int(x.before rlike ': *$')",
    "goes_on": "int(x.after rlike '^,? +[a-z]')",
    "sample_path": "int(coalesce(x.path, '') rlike '(?i)(test|example|sample|fixture|docs)')",
}


def findings(documents: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """Add ``findings``: every candidate of the text with its place, 24 characters on both sides, and the path."""
    filled = documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    where = f"cast({path} as string)" if path else "cast(null as string)"
    # A name is found together with its value: the value is what follows the name.
    value = f"regexp_replace(x.match, {quoted(f'^{NAMED}')}, '')"
    return (filled.withColumn("_found", spans_in("_text", *CANDIDATE))
            .withColumn("_found", F.expr(f"transform(_found, x -> struct({value} as match, x.end - length({value}) as start, x.end))"))
            .withColumn("findings", F.expr(f"""transform(_found, x -> struct(
                x.match, x.start, x.end, substring(_text, greatest(1, x.start - 23), least(24, x.start)) as before,
                substring(_text, x.end + 1, 24) as after, {where} as path))"""))
            .drop("_text", "_found"))


def examples(spark: SparkSession, size: int = 4000) -> DataFrame:
    """Labelled findings in made-up lines: random secrets given to credentials' names, and what else stands there or elsewhere."""
    def lines(salt: int, frames: list[str], value: Column, label: int, part: int) -> DataFrame:
        seed = F.xxhash64("id", F.lit(salt))
        named = F.replace(drawn(frames, seed, 1), F.lit("{n}"), drawn(NAMES, seed, 2))
        return spark.range(0, size // part, 1, 1).select(F.replace(named, F.lit("{v}"), value).alias("text"), F.lit(label).alias("label"))

    seed = F.xxhash64("id")
    words = [drawn(COMMON, seed, k) for k in range(3)]
    made = (lines(1, GIVEN, filled(drawn(SECRETS, seed, 4), seed), 1, 2)
            .union(lines(2, GIVEN, words[0], 0, 8))
            .union(lines(3, GIVEN, F.concat_ws("-", *words), 0, 16)).union(lines(4, GIVEN, F.concat_ws("_", *words[:2]), 0, 16))
            .union(lines(5, GIVEN, filled(drawn(HARMLESS, seed, 5), seed), 0, 8))
            .union(lines(7, PROSE, filled(drawn(["%%%", "%%%%%", "%%%%%%%", "%%%%%%%%%"], seed, 7), seed), 0, 8))
            .union(lines(6, UNNAMED, filled(drawn(NUMBERS, seed, 6), seed), 0, 8)))
    return findings(made).select(F.explode("findings").alias("x"), "label").select("x.*", "label")


def label_by_format(found: DataFrame, samples: int = 1000) -> DataFrame:
    """Labelled findings for tables without reviewed ones: made-up examples, and ``samples`` of the table's own strings that
    neither a credential's format nor its name marks, as harmless."""
    own = found.select(F.explode("findings").alias("x")).where(F.expr(f"not {CERTAIN} and {FEATURES['named']} = 0"))
    own = own.select("x.*", F.lit(0).alias("label"))
    return examples(found.sparkSession).unionByName(bounded_sample(own, "label", "match", samples))


def fit_secrets(labelled: DataFrame, samples: int = 4000) -> str | None:
    """The forest, from findings with a ``label`` (1 for a secret); at most ``samples`` of each label. None without both."""
    return random_forest(labelled.select("label", F.struct("match", "before", "after", "path").alias("x")), FEATURES, samples, depth=6)


def secrets_of(model: str | None, threshold: float = 0.5, reviewed: bool = False) -> Column:
    """The findings that are secrets, as structs (match, start, end, score).

    Those in a credential's format have score 1 whatever the model says, unless it learnt from ``reviewed`` findings.
    Without a model, only they are secrets.
    """
    certain = f"double(int({CERTAIN.replace('x.match', 'x.found.match')}))"
    score = certain if model is None else model if reviewed else f"greatest({certain}, {model})"
    return F.expr(f"filter(transform({described('findings', FEATURES)}, x -> struct(x.found.match, x.found.start, x.found.end, {score} as score)), "
                  f"x -> x.score >= {threshold}D)")


def masked(text: str, secrets: str) -> Column:
    """The text with its secrets masked, longest first; null stays null.

    Every occurrence is masked, but of plain words and of fewer than 8 signs only those behind a credential's name.
    """
    behind = f"concat({quoted(f'({NAMED})')}, regexp_replace(x.match, {quoted(r'([^A-Za-z0-9])')}, {quoted(r'\\$1')}))"
    return F.expr(f"aggregate(array_sort(transform({secrets}, x -> struct(-length(x.match) as size, x.match))), {text}, (done, x) -> "
                  f"if(length(x.match) < 8 or x.match rlike {quoted(WORD)}, regexp_replace(done, {behind}, '$1{MASK}'), "
                  f"replace(done, x.match, '{MASK}')))")


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None, path: str | None = None, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row for each document: doc_id, ``n_findings``, ``n_secrets`` and ``secrets`` (match, start, end, score).

    Trains on ``labelled`` findings if given, else as ``label_by_format`` says. Places are in
    code points, end exclusive. Null and empty texts have no findings; repeated secrets are all listed.
    """
    columns = {"doc_id": F.col(doc_id), "text": F.col(text)} | ({"path": F.col(path)} if path else {})
    narrow = documents.select(*[c.alias(name) for name, c in columns.items()])
    found = materialize(findings(narrow, path="path" if path else None).select("doc_id", "findings"), "secret-findings")
    model = fit_secrets(label_by_format(found) if labelled is None else labelled)
    return (found.select("doc_id", F.size("findings").cast("long").alias("n_findings"), secrets_of(model, reviewed=labelled is not None).alias("secrets"))
            .select("doc_id", "n_findings", F.size("secrets").cast("long").alias("n_secrets"), "secrets"))
