"""Finding candidate spans in texts, and scoring them with tree models, in SQL expressions only.

Tree ensembles are fitted with Spark ML and then written out as one SQL expression.
So documents are scored where they are read: spans are not exploded, shuffled or joined back.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.sampling import bounded_sample

SPAN = "array<struct<match string, start int, end int>>"


def located(text: str, pattern: str) -> Column:
    """All leftmost non-overlapping matches with start and end (exclusive) in code points.

    Matches alternate with the text between them, so their places follow from the lengths of both. The
    pattern must not contain groups that Java would number before its whole match, nor match nothing.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""
        aggregate(
            zip_with(regexp_extract_all({text}, '{quoted}', 0), split({text}, '{quoted}'), (m, g) -> struct(m as match, g as gap)),
            struct(0 as at, cast(array() as {SPAN}) as found),
            (done, next) -> struct(
                done.at + length(next.gap) + coalesce(length(next.match), 0) as at,
                if(next.match is null, done.found, array_append(done.found, struct(
                    next.match as match, done.at + length(next.gap) as start,
                    done.at + length(next.gap) + length(next.match) as end))) as found),
            done -> done.found)""")


def spans_in(text: str, hint: str, pattern: str) -> Column:
    """``located``, for texts that contain a match of the cheaper pattern ``hint``; no others can have one."""
    return F.when(F.col(text).rlike(hint), located(text, pattern)).otherwise(F.expr(f"cast(array() as {SPAN})"))


def described(spans: str, features: dict[str, str]) -> str:
    """SQL for an array of structs with the features of each span x, so that trees read numbers; ``found`` is x itself."""
    return f"transform({spans}, x -> struct(x as found, {', '.join(f'double({sql}) as {name}' for name, sql in features.items())}))"


def quoted(pattern: str) -> str:
    """The text as an SQL literal."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def filled(mask: Column, seed: Column) -> Column:
    """The mask with a random sign in place of each ``#`` (digit), ``@`` (capital), ``%`` (small letter), ``~`` (any of them)
    and ``^`` (hexadecimal digit)."""
    signs = {"#": "0123456789", "@": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "%": "abcdefghijklmnopqrstuvwxyz"}
    signs |= {"~": "".join(signs.values()), "^": "0123456789abcdef"}

    def sign(letter: Column, place: Column) -> Column:
        drawn = F.xxhash64(seed, place)
        out = letter
        for mark, choice in signs.items():
            out = F.when(letter == mark, F.substr(F.lit(choice), F.pmod(drawn, F.lit(len(choice))).cast("int") + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(mask, ""), sign), "")


def drawn(choices: list[str] | Column, seed: Column, salt: int) -> Column:
    """One of the texts, at random."""
    texts = choices if isinstance(choices, Column) else F.array(*map(F.lit, choices))
    return F.get(texts, F.pmod(F.xxhash64(seed, F.lit(salt)), F.size(texts)).cast("int"))


def _tree(node, features: list[str], leaf) -> str:
    if node.subtreeDepth() == 0:
        return f"{leaf(node)!r}D"
    split = node.split()
    return (f"if({features[split.featureIndex()]} <= {split.threshold()!r}D, {_tree(node.leftChild(), features, leaf)}, "
            f"{_tree(node.rightChild(), features, leaf)})")


def _fit(labelled: DataFrame, features: dict[str, str], estimator, samples: int):
    sample = bounded_sample(labelled.select("label", "x", F.concat_ws("\n", "x.before", "x.match").alias("key")), "label", "key", samples)
    numbers = sample.select(F.col("label").cast("double"), F.expr(f"{described('array(x)', features)}[0]").alias("x")).select("label", "x.*").drop("found")
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(numbers).select("label", "features")
    vectors = vectors.repartition(4).cache()
    try:
        labels = vectors.select("label").distinct().count()
        return estimator.fit(vectors) if labels == 2 else None
    finally:
        vectors.unpersist()


def boosted_trees(counted: DataFrame, features: list[str], trees: int = 10, depth: int = 3, seed: int = 1) -> str | None:
    """Gradient-boosted trees as an SQL expression of an x that ``described`` makes; its value is the probability of label 1.

    ``counted`` has a ``label`` (0 or 1), a column for each feature, and in ``weight`` how much the examples count that
    share these. So every example can be fitted, at a cost that follows the number of different ones. None if only one
    label occurs.
    """
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(counted.withColumn("label", F.col("label").cast("double")))
    vectors = vectors.select("label", "features", "weight").cache()
    try:
        if vectors.select("label").distinct().count() < 2:
            return None
        model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed, weightCol="weight").fit(vectors)
    finally:
        vectors.unpersist()
    parts = [f"{weight!r}D * {_tree(tree._java_obj.rootNode(), [f'x.{name}' for name in features], lambda node: node.prediction())}"
             for tree, weight in zip(model.trees, model.treeWeights, strict=True)]
    return f"1 / (1 + exp(-2 * ({' + '.join(parts)})))"


def random_forest(labelled: DataFrame, features: dict[str, str], samples: int = 2000, trees: int = 15, depth: int = 5,
                  seed: int = 1) -> str | None:
    """A random forest, in the same form as ``boosted_trees``.

    ``labelled`` has a ``label`` (0 or 1) and a struct ``x``, whose fields ``before`` and ``match`` tell rows apart.
    The features are SQL of ``x``. At most ``samples`` rows of each label are fitted.
    """
    model = _fit(labelled, features, RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed), samples)
    if model is None:
        return None

    def share(node) -> float:
        stats = [node.impurityStats().stats()[k] for k in (0, 1)]
        return stats[1] / sum(stats)

    parts = [_tree(tree._java_obj.rootNode(), [f"x.{name}" for name in features], share) for tree in model.trees]
    return f"({' + '.join(parts)}) / {len(parts)}D"
