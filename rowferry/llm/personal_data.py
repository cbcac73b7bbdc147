"""Personal data: certain formats by rule, and further spans that boosted trees judge by their format and context.

Four kinds have a format that can be checked: e-mail addresses, IPv4 addresses, payment cards and phone
numbers. Wide generators propose account numbers, codes and other numbers, which may overlap. Whether these
are personal shows in the words around them: gradient-boosted trees learn it from examples and from the
corpus' own numbers, and a threshold for each kind, set on examples held out from the trees, selects spans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.llm.spans import boosted_trees, described, drawn, filled, quoted, spans_in
from rowferry.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Each begins where the last match ended or not inside a run of its first characters: a match that began
# inside one would also match from the run's start. This keeps long runs from being searched again and again.
PATTERNS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][ -]?[0-9]", r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Proposals: account numbers that begin with a country, numbers with an identity's letters, and numbers in groups.
WIDE = {
    "account": ("[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z]{0,7}+ ?[0-9]){8,30}+[A-Z]{0,3}+"),
    "code": ("[A-Z][0-9]{6}|[0-9]{6}[A-Z]", r"(?<![A-Za-z0-9])(?:[A-Z]{1,3}[0-9]{6,10}+[A-Z]?+|[0-9]{6,10}+[A-Z])(?![A-Za-z0-9])"),
    "number": ("[0-9]", r"(?<![A-Za-z0-9])(?:\([0-9]{1,5}+\) ?)?+[0-9](?:[ ./-]?[0-9]){5,}+[A-Za-z]*+"),  # with letters: no number
}

CHECKS = {
    "email": "true",
    "ip": "forall(split(x.match, '[.]'), part -> length(ltrim('0', part)) <= 3 and "
          "coalesce(try_cast(nullif(ltrim('0', part), '') as int), 0) <= 255)",
    # Luhn: from the right, every second digit is doubled, and the digits of all results sum to a multiple of 10.
    "card": "length(regexp_replace(x.match, '[^0-9]', '')) between 13 and 19 and aggregate("
            "transform(split(reverse(regexp_replace(x.match, '[^0-9]', '')), ''), "
            "(d, k) -> if(k % 2 = 0, int(d), int(d) * 2 - if(int(d) > 4, 9, 0))), 0, (sum, d) -> sum + coalesce(d, 0)) % 10 = 0",
    "phone": "length(regexp_replace(x.match, '[^0-9]', '')) between 9 and 15",
}

# Words before a number that tell what it is, in the languages of the corpus. The last group tells of harmless numbers.
TELLING = {
    "phone": ["phone", "tel", "telephone", "mobile", "cell", "fax", "call", "call me", "whatsapp", "telefon", "handy", "anrufen",
              "téléphone", "portable", "appelez", "teléfono", "móvil", "llame"],
    "bank": ["iban", "account", "bank account", "account number", "konto", "kontonummer", "compte", "cuenta"],
    "identity": ["ssn", "social security", "passport", "national id", "identity card", "driving licence", "tax id", "ausweis",
                 "steuernummer", "passeport", "pasaporte", "dni"],
    "thing": ["order", "invoice", "version", "page", "price", "total", "isbn", "part", "build", "date", "since", "year", "ticket",
              "article", "rechnung", "bestellung", "facture", "commande", "factura", "pedido"],
}
# Formats of examples, as masks; ``DE`` begins an account number that gets its two check digits.
MASKS = {
    "phone": ["0### #######", "0### ########", "0## ########", "0#### ######", "(###) ###-####", "###-###-####", "0# ## ## ## ##", "### ### ###", "0##########", "###.###.####"],
    "bank": ["DE##################", "DE#### #### #### #### ##", "########", "##########", "##-##-## ########"],
    "identity": ["###-##-####", "#########", "@#######", "@########", "########@", "@@#######", "## ### ### ###"],
    "thing": ["20##-0#-1#", "1#.0#.20##", "0#/1#/19##", "########", "###########", "################", "20##-########", "#.##.####", "@@######", "@@## #### #### ####"],
}


def _before(words: list[str]) -> str:
    return f"int(x.before rlike {quoted(f'(?i)(?<![^\\W_])(?:{'|'.join(words)})(?![^\\W_])')})"


# An account number's remainder by 97, its first four signs moved to the end and letters counting from 10, is 1.
REMAINDER = ("aggregate(split(concat(substring({0}, 5), left({0}, 4)), ''), 0, (r, c) -> "
             "if(c between '0' and '9', r * 10 + int(c), r * 100 + ascii(c) - 55) % 97)")

# What the trees see of a proposal x: its format, and which telling words stand shortly before it.
FORMAT = {
    "size": "length(x.match)",
    "digits": "length(regexp_replace(x.match, '[^0-9]', ''))",
    "letters": "length(regexp_replace(x.match, '[^A-Za-z]', ''))",
    "parts": "size(split(x.match, '[^0-9A-Z]+'))",
    "zero": "int(x.match rlike '^[(]?0')",
    "dated": "int(x.match rlike '(^|[^0-9])(19|20)[0-9]{2}([^0-9]|$)')",
    "valid": f"if(x.kind = 'account', int({REMAINDER.format("replace(x.match, ' ', '')")} = 1), 0)",
} | {name: _before(words) for name, words in TELLING.items()}


@dataclass
class PersonalModel:
    """The trees' probability as SQL, and the least probability for each kind; kinds without one add nothing."""

    trees: str | None = None
    least: dict[str, float] = field(default_factory=dict)


def proposals(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add one array column of checked spans for each of KINDS, and ``wide``: proposals that overlap none of them."""
    filled_text = documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    found = filled_text.withColumns({kind: spans_in("_text", *PATTERNS[kind]) for kind in KINDS}
                                    | {f"_{kind}": spans_in("_text", *pattern) for kind, pattern in WIDE.items()})
    every = ", ".join(f"transform(_{kind}, x -> struct('{kind}' as kind, x.match, x.start, x.end))" for kind in WIDE)
    return (found.withColumns({kind: F.expr(f"filter({kind}, x -> {CHECKS[kind]})") for kind in KINDS})
            .withColumn("_checked", F.flatten(F.array(*KINDS)))
            .withColumn("wide", F.expr(f"""transform(
                filter(concat({every}), x -> not (x.kind = 'number' and x.match rlike '[A-Za-z]$') and not exists(_checked, y -> y.start < x.end and x.start < y.end)),
                x -> struct(x.kind, x.match, x.start, x.end, substring(_text, greatest(1, x.start - 31), least(32, x.start)) as before))"""))
            .drop("_text", "_checked", *[f"_{kind}" for kind in WIDE]))


def examples(spark: SparkSession, size: int = 6000) -> DataFrame:
    """Labelled proposals from made-up phrases: numbers behind the words that tell of them, and numbers of things.

    A number is personal if it has a format of its kind and stands behind a word of that kind. The same formats
    behind other words, and the formats of things behind any word, are not. Account numbers with right check digits
    are personal behind any word.
    """
    words_before = TELLING | {"thing": [*TELLING["thing"], "see", "and", "the", "with", "for", "there", "x", "la", "und", "est"]}
    kinds = [kind for kind in TELLING if kind != "thing"]
    cases = [(kind, kind, 1) for kind in kinds] + [("thing", kind, 0) for kind in MASKS] + [(kind, "thing", 0) for kind in kinds if kind != "bank"]
    case, seed = F.pmod("id", F.lit(len(cases))).cast("int"), F.xxhash64(F.expr(f"id div {len(cases)}"), F.pmod("id", F.lit(len(cases))).cast("int"))

    def of_case(choices: list[list[str]]) -> Column:
        return F.get(F.array(*[F.array(*map(F.lit, texts)) for texts in choices]), case)

    value = filled(drawn(of_case([MASKS[masks] for _, masks, _ in cases]), seed, 1), seed)
    checked = F.expr(f"if(value like 'DE%', concat('DE', lpad(98 - {REMAINDER.format("concat('DE00', substring(replace(value, ' ', ''), 5))")}, 2, '0'), "
                     "substring(value, 5)), value)")
    phrases = (spark.range(0, size // len(cases) * len(cases), 1, 1)
               .select(value.alias("value"), drawn(of_case([words_before[words] for words, _, _ in cases]), seed, 2).alias("word"),
                       drawn([" ", ": ", " is ", " on ", " no. ", " number "], seed, 3).alias("link"),
                       F.get(F.array(*[F.lit(label) for _, _, label in cases]), case).alias("label"))
               .select(F.concat("word", "link", checked).alias("text"), F.when(F.col("value").startswith("DE"), 1).otherwise(F.col("label")).alias("label")))
    return proposals(materialize(phrases, "personal-phrases")).select("label", F.explode("wide").alias("x"))


def _counted(labelled: DataFrame, own: bool) -> DataFrame:
    """How many labelled proposals look the same to the trees: ``n`` for each label, kind and combination of features.

    A quarter of all proposals is marked as ``held_out``; ``own`` marks the corpus' numbers.
    """
    held_out = F.pmod(F.xxhash64("x.before", "x.match"), F.lit(4)) == 0
    seen = labelled.select("label", F.col("x.kind").alias("kind"), held_out.alias("held_out"), F.lit(own).alias("own"),
                           *[F.expr(f"double({sql})").alias(name) for name, sql in FORMAT.items()])
    return seen.groupBy(*seen.columns).agg(F.count(F.lit(1)).alias("n"))


def fit_personal(proposed: DataFrame, labelled: DataFrame | None = None, own_weight: int = 1000, precision: float = 0.95) -> PersonalModel:
    """Fit the trees on three quarters of the labelled proposals, and set each kind's threshold on the rest.

    ``labelled`` holds reviewed proposals (label 0 or 1, and x as in ``wide``). Without it, made-up examples are used,
    and with them all of the corpus' numbers that no telling word precedes, as harmless. These are far more than the
    examples in a large corpus, so beyond ``own_weight`` of them each counts less, and all together as much as that many.
    The threshold of a kind lies just below the least score from which on at least ``precision`` of its held-out
    proposals are personal. Proposals that look the same to the trees are counted, so all of them are learnt from.
    """
    if labelled is None:
        known = " + ".join(FORMAT[name] for name in TELLING)
        plain = proposed.select(F.explode("wide").alias("x")).where(F.expr(f"{known} = 0 and {FORMAT['valid']} = 0")).select(F.lit(0).alias("label"), "x")
        counted = _counted(examples(proposed.sparkSession), False).union(_counted(plain, True))
    else:
        counted = _counted(labelled.where("label is not null"), False)
    counted = materialize(counted, "personal-examples")
    numbers = counted.where("own").agg(F.sum("n")).first()[0] or 0
    counted = counted.withColumn("weight", F.col("n") * F.when(F.col("own"), min(1.0, own_weight / max(1, numbers))).otherwise(1.0))
    trees = boosted_trees(counted.where("not held_out"), list(FORMAT), trees=12, depth=4)
    if trees is None:
        return PersonalModel()
    features = f"named_struct({', '.join(f"'{name}', {name}" for name in FORMAT)})"
    scored = (counted.where("held_out").withColumn("score", F.expr(f"transform(array({features}), x -> {trees})[0]"))
              .groupBy("kind", "score").agg(F.sum("weight").alias("all"), F.sum(F.col("weight") * F.col("label")).alias("personal")))
    best_first = Window.partitionBy("kind").orderBy(F.desc("score"))  # one row for each score that the trees can give
    middle = (F.col("score") + F.coalesce(F.lead("score").over(best_first), F.lit(0.0))) / 2
    least = (scored.withColumns({"right": F.sum("personal").over(best_first) / F.sum("all").over(best_first), "middle": middle})
             .where((F.col("right") >= precision) & (F.col("personal") > 0)).groupBy("kind").agg(F.min("middle").alias("least")).collect())
    return PersonalModel(trees, {row.kind: row.least for row in least})


def checked_spans() -> Column:
    """The spans of KINDS, as structs (kind, start, end), by kind and start."""
    return F.concat(*[F.expr(f"transform({kind}, x -> struct('{kind}' as kind, x.start, x.end))") for kind in KINDS])


def added_spans(model: PersonalModel) -> Column:
    """The proposals that the trees select, by kind and start; of those that overlap, only the best."""
    none = "cast(array() as array<struct<kind string, start int, end int>>)"
    if model.trees is None or not model.least:
        return F.expr(none)
    least = f"case x.kind {' '.join(f"when '{kind}' then {score!r}D" for kind, score in model.least.items())} else 2D end"
    scored = f"transform({described('wide', FORMAT)}, x -> struct(-({model.trees}) as minus, x.found.kind, x.found.start, x.found.end))"
    best = (f"aggregate(array_sort(filter({scored}, x -> -x.minus >= {least})), {none}, (kept, x) -> "
            "if(exists(kept, y -> y.start < x.end and x.start < y.end), kept, array_append(kept, struct(x.kind, x.start, x.end))))")
    return F.expr(f"array_sort({best})")


def find_personal_data(documents: DataFrame, labelled: DataFrame | None = None, precision: float = 0.95, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """One row for each document: doc_id, ``checked`` (spans of KINDS) and ``found`` (these and the trees' additions).

    Spans are structs (kind, start, end) in code points, end exclusive, by kind as in KINDS and then start; the
    added kinds (those of WIDE) come last. Null and empty texts have none. ``labelled`` and ``precision`` are those
    of ``fit_personal``.
    """
    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    proposed = materialize(proposals(narrow).drop("text"), "personal-data")
    added = added_spans(fit_personal(proposed, labelled, precision=precision))
    return proposed.select("doc_id", checked_spans().alias("checked"), F.concat(checked_spans(), added).alias("found"))
