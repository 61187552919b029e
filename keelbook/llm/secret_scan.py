"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates: any long run of token characters, any value assigned to a
name such as "password", and any password in a URL. Most are long words, IDs, checksums or
placeholders. A forest trained on hand-labelled findings classifies them by length, character class
transitions, dictionary coverage, path and surrounding words.

Labels never cover every type of secret. If the only labelled hexadecimal values are checksums, the
trees learn to reject that entire alphabet. An equal number of "blind" trees is therefore trained
with the alphabet features masked, and a candidate is also kept if they flag it with high confidence.

Only built-in Spark is used. The trained forest is a node array traversed by a SQL expression.
"""

import json
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from keelbook.llm.documents import text_hash
from keelbook.llm.secret_features import (
    ALPHABET_FEATURES,
    FEATURE_NAMES,
    fit_term_weights,
    extract_features,
)
from keelbook.llm.steps import settle
from keelbook.sources.files import FileSystemClient
from keelbook.sources.workspace import new_scratch_path

CONTEXT_CHARS = 40

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_SECRET_NAME = "(?i:password|passwd|passphrase|pwd|secret|token|key)"
_ASSIGNMENT = r"""["']?\h*+(?::=|=>|[:=])\h*+["']?"""
_URL_USER = r"://[^\s:/@]*+:"
# A match is the value plus its prefix, if any: an assignment operator or a URL username.
_CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{16,}}+(?:(?<!{_SECRET_NAME})={{1,2}})?"
    rf"|{_URL_USER}[^\s/@]++(?=@)"
    rf"""|(?<=[A-Za-z])(?=["']?\h*+[:=])(?<={_SECRET_NAME})(?>{_ASSIGNMENT})[^\s"',;]{{6,}}+"""
)
_PREFIX_PATTERN = rf"^(?:{_URL_USER}(?=.)|{_ASSIGNMENT})"

_NODES_SCHEMA = (
    "array<struct<feature:int,threshold:double,left:int,right:int,share:double>>"
)


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as a flat node list, with its term weight table (`clues`).

    Leaves point to themselves. The trees rooted at `blind_roots` do not use alphabet features.
    """

    nodes: list[dict]
    roots: list[int]
    depth: int
    clues: DataFrame
    blind_roots: list[int] = field(default_factory=list)

    @classmethod
    def from_model(
        cls, model: RandomForestClassificationModel, term_weights: DataFrame
    ) -> Self:
        """Create a forest from the trees of an MLlib model."""
        return cls(
            *_flatten_forest(term_weights.sparkSession, model),
            model.getMaxDepth(),
            term_weights,
        )

    def with_blind_trees(self, model: RandomForestClassificationModel) -> Self:
        """Return a copy that uses the trees of `model` as its alphabet-blind trees."""
        nodes, roots = _flatten_forest(
            self.clues.sparkSession, model, first=len(self.nodes)
        )
        depth = max(self.depth, model.getMaxDepth())
        return replace(self, nodes=self.nodes + nodes, depth=depth, blind_roots=roots)

    def score(self, features: Column) -> Column:
        """Return the secret probability of a feature array, averaged over the trees.

        If the squared probability from the blind trees is higher, it is used instead. Squaring
        lets them override when confident, but not when only the alphabet separates the classes.
        """
        nodes = F.from_json(F.lit(json.dumps(self.nodes)), _NODES_SCHEMA)

        def select_child(node: Column, _: Column) -> Column:
            goes_left = features[node["feature"]] <= node["threshold"]
            return nodes[F.when(goes_left, node["left"]).otherwise(node["right"])]

        def add_tree_score(acc: Column, root: Column) -> Column:
            leaf = F.aggregate(
                F.array_repeat(F.lit(0), self.depth), nodes[root], select_child
            )
            return acc + leaf["share"]

        def mean_score(roots: list[int]) -> Column:
            return F.aggregate(F.lit(roots), F.lit(0.0), add_tree_score) / len(roots)

        base_score = mean_score(self.roots)
        return (
            F.greatest(base_score, mean_score(self.blind_roots) ** 2)
            if self.blind_roots
            else base_score
        )

    def save(self, path: str) -> None:
        """Save the forest to a new directory, so later scans do not need the labelled secrets."""
        self.clues.write.parquet(f"{path}/clues")
        trees = {name: value for name, value in vars(self).items() if name != "clues"}
        payload = json.dumps({**trees, "features": FEATURE_NAMES})
        FileSystemClient(self.clues.sparkSession, path).write_text(
            f"{path}/trees.json", payload
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """The forest that was saved at `path`; `ValueError` if it was grown on other features."""
        trees = json.loads(
            FileSystemClient(spark, path).read_text(f"{path}/trees.json")
        )
        if trees.pop("features", None) != list(FEATURE_NAMES):
            raise ValueError(
                f"the forest at {path} was grown on other features; fit it again"
            )
        term_weights = spark.read.schema("clue long, weight double").parquet(
            f"{path}/clues"
        )
        return cls(**trees, clues=term_weights)


def find_secret_candidates(docs: DataFrame, path: Column | str = "path") -> DataFrame:
    """Extract all candidate secrets from the full texts. Label a sample to train a forest.

    Returns `doc_id`, `text_hash`, `path`, `start` (zero-based character offset), `value`, and the
    context `before` and `after` it, up to `CONTEXT_CHARS` or the adjacent candidate. Null or empty
    texts have no candidates. Duplicate rows are reported once, and null IDs and paths are preserved.
    """
    path = F.col(path) if isinstance(path, str) else path
    matches = F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0).alias(
        "matched"
    )
    key_cols = ["doc_id", "text_hash", "path"]
    candidates = (
        docs.select(
            "doc_id", text_hash(), path.cast("string").alias("path"), "text", matches
        )
        .withColumn(
            "gaps", F.when(F.size("matched") > 0, F.split("text", _CANDIDATE_PATTERN))
        )
        .selectExpr(
            *key_cols,
            "matched",
            "transform(gaps, gap -> length(gap)) AS skipped",
            f"transform(gaps, gap -> right(gap, {CONTEXT_CHARS})) AS before",
            f"transform(slice(gaps, 2, size(matched)), gap -> left(gap, {CONTEXT_CHARS})) AS after",
        )
        .selectExpr(
            *key_cols,
            "posexplode(arrays_zip(matched, skipped, before, after)) AS (n, c)",
        )
        .select(*key_cols, "n", "c.*")
        .filter("matched IS NOT NULL")
        .distinct()
    )
    doc_window = Window.partitionBy(*key_cols).orderBy("n")
    value = F.regexp_replace("matched", _PREFIX_PATTERN, "")
    prefix = F.regexp_replace(
        F.regexp_extract("matched", _PREFIX_PATTERN, 0), r"\h+", " "
    )
    # A long name matches as a candidate itself, but must still appear in its value's context.
    adjacent_match = F.when(F.col("skipped") == 0, F.lag("matched").over(doc_window))
    end = F.sum(F.col("skipped") + F.length("matched")).over(doc_window)
    return candidates.select(
        *key_cols,
        (end - F.length(value)).alias("start"),
        value.alias("value"),
        F.right(
            F.concat_ws("", adjacent_match, "before", prefix), F.lit(CONTEXT_CHARS)
        ).alias("before"),
        "after",
    )


def fit_secret_forest(
    findings: DataFrame,
    dictionary: DataFrame,
    *,
    max_findings: int = 10_000,
    n_trees: int = 32,
    depth: int = 10,
    seed: int = 0,
) -> SecretForest:
    """Train a forest on findings with `value`, `before`, `after`, `path` and the label `is_secret`.

    For `dictionary`, see `secret_features.build_ngram_dictionary`. At most `max_findings` distinct
    findings are sampled by hash. Rows with a null label or value are dropped. If none remain, the
    forest filters nothing and every candidate scores 1. Trains `n_trees` trees on all features and
    another `n_trees` with the alphabet features masked.
    """
    columns = ["value", "before", "after", "path"]
    labelled = (
        findings.select(*columns, F.col("is_secret").cast("boolean"))
        .dropna(subset=["value", "is_secret"])
        .withColumn("key", F.xxhash64(*columns, "is_secret"))
    )
    n_distinct = labelled.agg(F.approx_count_distinct("key")).first()[0]
    downsampled = labelled.filter(
        F.col("key") % max(1, n_distinct // max_findings) == 0
    ).distinct()
    sample = settle(downsampled.orderBy("key").limit(max_findings))
    term_weights = settle(fit_term_weights(sample, dictionary))
    if not n_distinct:
        return SecretForest([_make_leaf(0, 1.0)], [0], 0, term_weights)

    features_df = extract_features(sample, ["key", "is_secret"], term_weights)
    train_df = settle(features_df.orderBy("key").limit(max_findings))
    # Most features describe only the value, so splits need a large subset to see context features.
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
    )

    def train(features: Column) -> RandomForestClassificationModel:
        label = F.col("is_secret").cast("double").alias("label")
        return classifier.fit(
            train_df.select(array_to_vector(features).alias("features"), label)
        )

    # Zero out the alphabet features: trees never split on a constant, and indices stay unchanged.
    feature_mask = F.lit(
        [float(name not in ALPHABET_FEATURES) for name in FEATURE_NAMES]
    )
    masked = F.zip_with("features", feature_mask, lambda value, mask: value * mask)
    return SecretForest.from_model(
        train(F.col("features")), term_weights
    ).with_blind_trees(train(masked))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    path: Column | str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each candidate from `find_secret_candidates`, never returning the full value.

    Returns `doc_id`, `text_hash`, `path`, `start`, `length`, `preview` (the first quarter of the
    value, at most four characters), `score`, and `is_secret` (`score >= threshold`). A null path or
    context is treated as empty.
    """
    preview = F.left("value", F.least(F.lit(4), (F.length("value") / 4).cast("int")))
    candidates = find_secret_candidates(docs, path).withColumns(
        {"length": F.length("value"), "preview": preview}
    )
    output_cols = ["doc_id", "text_hash", "path", "start", "length", "preview"]
    features_df = extract_features(candidates, output_cols, forest.clues)
    scored = features_df.select(
        *output_cols, forest.score(F.col("features")).alias("score")
    )
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def _make_leaf(index: int, probability: float) -> dict:
    return {
        "feature": 0,
        "threshold": 0.0,
        "left": index,
        "right": index,
        "share": probability,
    }


def _read_model_nodes(
    spark: SparkSession, model: RandomForestClassificationModel
) -> list[Row]:
    """Save the model and read back its nodes, since MLlib only exposes them in serialized form."""
    model_dir = new_scratch_path(spark, "forest")
    model.save(model_dir)
    node_rows = (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*").collect()
    )
    FileSystemClient(spark, model_dir).remove(model_dir)
    return sorted(node_rows, key=lambda node: (node.treeID, node.id))


def _flatten_forest(
    spark: SparkSession, model: RandomForestClassificationModel, first: int = 0
) -> tuple[list[dict], list[int]]:
    """Return the nodes of all trees, indexed consecutively from `first`, and the root indices."""
    node_rows = _read_model_nodes(spark, model)
    index_by_id = {
        (node.treeID, node.id): index for index, node in enumerate(node_rows, first)
    }
    nodes = []
    for index, node in enumerate(node_rows, first):
        nodes.append(
            _make_leaf(
                index, sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)
            )
        )
        if node.leftChild >= 0:
            nodes[-1].update(
                feature=node.split.featureIndex,
                threshold=node.split.leftCategoriesOrThreshold[0],
                left=index_by_id[node.treeID, node.leftChild],
                right=index_by_id[node.treeID, node.rightChild],
            )
    return nodes, [index for (_, node_id), index in index_by_id.items() if node_id == 0]
