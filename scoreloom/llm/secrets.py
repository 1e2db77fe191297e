"""Detect credentials in text and distinguish them from hashes, ids and placeholders in Spark SQL.

A permissive regex extracts candidates. A random forest trained on labelled findings then scores
each candidate on its length, character transitions, dictionary coverage, file path and
surrounding words. The trees are compiled to ``CASE`` expressions, so no UDFs are needed.
"""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    char_length,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    lag,
    lead,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    substr,
    try_divide,
    xxhash64,
)

from scoreloom.functions.arrays import array_sum
from scoreloom.llm.frames import stage_lookup, bounded_sample, stage
from scoreloom.sources.folders import Folder

# Keywords that indicate a credential, a non-secret value and a placeholder, respectively.
SECRET_WORDS = (
    "pass(?:word|wd|phrase)?|pwd|secret|token|(?:api)?key|auth|bearer|credentials?"
)
NON_SECRET_WORDS = (
    "sha|md|hash|digest|checksum|commit|revision|etag|uuid|id|order|version|name"
)
PLACEHOLDER_WORDS = (
    r"example|sample|dummy|placeholder|change_?me|your|redacted|xxxx|\*\*\*|\$\{"
)
# Path components that indicate sample code and configuration files, respectively.
SAMPLE_PATHS = "tests?|specs?|examples?|samples?|fixtures?|mocks?|docs?|readme"
SETTINGS_PATHS = (
    "env|config|conf|settings|secrets?|credentials|deploy|ya?ml|properties|ini"
)
# Documented key prefixes of common services.
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|sk_live_|xox[abp]-|eyJ"

# A candidate is a value after = or :, or a long token with a digit or a non-initial capital letter.
_ASSIGNMENT_PREFIX = r"""[=:][ \t]*+["']?+"""
_ASSIGNED_VALUE = _ASSIGNMENT_PREFIX + r"""(?!//)[^\s"'`,;<>]{6,}+"""
_LONG_TOKEN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?[0-9]|[\w+/-]+?[A-Z])"
    r"""[\w+/-]++(?:==?+(?![\w+/"']))?"""
)
_CANDIDATE = f"{_ASSIGNED_VALUE}|{_LONG_TOKEN}"

_CONTEXT_CHARS = 48
_SHORTEST_WORD, _LONGEST_WORD = 4, 12


def find_candidates(docs: DataFrame, path: str = "path") -> DataFrame:
    """Extract all candidate credentials from the full ``text`` of each row.

    Returns ``doc_id``, ``path`` (from the column named by the ``path`` argument), ``start`` (a
    zero-based character offset), ``value``, and the context ``before`` and ``after`` the value.
    Null or empty text yields no candidates. Duplicate rows count once, null ids and paths are
    preserved, and other columns are ignored.
    """
    matched_docs = docs.filter(col("text").rlike(_CANDIDATE)).select(
        "doc_id",
        col(path).alias("path"),
        xxhash64("text").alias("text_hash"),
        regexp_extract_all("text", lit(_CANDIDATE), 0).alias("match"),
        split("text", _CANDIDATE).alias("gap"),
    )
    doc_keys = ["doc_id", "path", "text_hash"]
    context_chars = lit(_CONTEXT_CHARS)
    exploded_segments = posexplode(arrays_zip("gap", "match")).alias("no", "piece")
    segments = matched_docs.select(*doc_keys, exploded_segments)
    segments = segments.select(
        *doc_keys,
        "no",
        "piece.match",
        char_length("piece.gap").alias("gap_length"),
        F.left("piece.gap", context_chars).alias("gap_start"),
        F.right("piece.gap", context_chars).alias("gap_end"),
    ).distinct()

    doc_window = Window.partitionBy(*doc_keys).orderBy("no")
    prefix = regexp_extract("match", f"^{_ASSIGNMENT_PREFIX}", 0)
    value = substr("match", char_length(prefix) + 1)
    end_offset = F.sum(col("gap_length") + char_length("match")).over(doc_window)
    preceding_text = concat_ws("", lag("match").over(doc_window), "gap_end", prefix)
    return segments.select(
        "doc_id",
        "path",
        (end_offset - char_length(value)).alias("start"),
        value.alias("value"),
        F.right(preceding_text, context_chars).alias("before"),
        lead("gap_start").over(doc_window).alias("after"),
    ).filter(col("value").isNotNull())


def build_word_dictionary(docs: DataFrame, min_count: int = 3) -> DataFrame:
    """Return every ``word`` that occurs at least ``min_count`` times in the corpus."""
    pattern = rf"\b[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+\b"
    words = docs.select(
        explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    word_counts = (
        words.groupBy(lower("word").alias("word"))
        .count()
        .filter(col("count") >= min_count)
    )
    return word_counts.select("word")


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and its word dictionary, stored in ``folder``."""

    folder: Folder

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: DataFrame,
        folder: Folder,
        max_findings: int = 20_000,
        num_trees: int = 24,
        max_depth: int = 7,
    ) -> "SecretFilter":
        """Fit on candidates with a boolean ``is_secret`` label and save the model to a new folder.

        Training uses at most ``max_findings`` rows, sampled by hash. Findings with a null label or
        value are skipped. If none remain, no forest is trained and every candidate is flagged.
        """
        model = cls(folder)
        words = dictionary.select(lower("word").alias("word")).dropna().distinct()
        words.write.parquet(folder.file("dictionary"))
        columns = ["path", "value", "before", "after", "is_secret"]
        labelled = findings.select(columns).dropna(subset=["value", "is_secret"])
        sample = stage(bounded_sample(stage(labelled), columns, max_findings))
        if not sample.isEmpty():
            # The forest's random sampling depends on row order, so sort for reproducibility.
            training_df = (
                model._with_features(sample)
                .repartition(1)
                .sortWithinPartitions(*columns)
            )
            training_df = training_df.select(
                array_to_vector(array(*_feature_columns())).alias("features"),
                col("is_secret").cast("double").alias("label"),
            )
            classifier = RandomForestClassifier(
                numTrees=num_trees, maxDepth=max_depth, seed=0
            )
            classifier.fit(stage(training_df)).save(folder.file("forest"))
        return model

    def scan(
        self, docs: DataFrame, path: str = "path", threshold: float = 0.5
    ) -> DataFrame:
        """Return the ``find_candidates`` rows with ``probability`` and ``is_secret`` added.

        A probability greater than or equal to ``threshold`` is classified as a secret.
        """
        candidates = stage(find_candidates(docs, path))
        scored = self._with_features(candidates).withColumn(
            "probability", self._probability()
        )
        is_secret = (col("probability") >= threshold).alias("is_secret")
        return scored.select(*candidates.columns, "probability", is_secret)

    def _with_features(self, candidates: DataFrame) -> DataFrame:
        dictionary = self.folder.spark.read.parquet(self.folder.file("dictionary"))
        coverage = stage(_count_dictionary_chars(candidates, dictionary))
        hashed = candidates.withColumn("value_hash", xxhash64("value"))
        return stage(
            hashed.join(coverage, "value_hash", "left").withColumns(_feature_columns())
        )

    def _probability(self) -> Column:
        """Return the fraction of secrets in the leaf a row reaches, averaged over all trees."""
        if not self.folder.has("forest"):
            return lit(1.0)
        node_rows = self.folder.spark.read.parquet(
            self.folder.file("forest/data")
        ).collect()
        nodes = {(tree_id, node.id): node for tree_id, node in node_rows}
        feature_names = list(_feature_columns())

        def compile_node(tree_id: int, node_id: int) -> str:
            node = nodes[tree_id, node_id]
            if node.leftChild < 0:
                return f"{sum(node.impurityStats[1:]) / sum(node.impurityStats)!r}D"
            (threshold,) = node.split.leftCategoriesOrThreshold
            left = compile_node(tree_id, node.leftChild)
            right = compile_node(tree_id, node.rightChild)
            feature = feature_names[node.split.featureIndex]
            return f"CASE WHEN {feature} <= {threshold!r}D THEN {left} ELSE {right} END"

        tree_scores = [
            F.expr(compile_node(tree_id, 0))
            for tree_id in sorted({tree_id for tree_id, _ in nodes})
        ]
        return array_sum(array(*tree_scores)) / len(tree_scores)


def _feature_columns() -> dict[str, Column]:
    """Return the candidate feature expressions by name, in feature vector order."""
    value = col("value")
    length = char_length("value")
    before = regexp_replace("before", "(?<=[a-z])(?=[A-Z])", "_")

    def match_ratio(pattern: str) -> Column:
        return try_divide(regexp_count(value, lit(pattern)), length)

    def contains_keyword(text: Column, keywords: str, suffix: str = "") -> Column:
        return text.rlike(f"(?i)(?<![a-z])(?:{keywords})(?![a-z]){suffix}")

    features = {
        "value_length": length,
        "class_transitions": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "digit_share": match_ratio("[0-9]"),
        "capital_share": match_ratio("[A-Z]"),
        "symbol_share": match_ratio("[^a-zA-Z0-9]"),
        "has_key_prefix": value.rlike(f"^(?:{KEY_PREFIXES})"),
        "dictionary_coverage": try_divide("covered", length),
        "has_placeholder": value.rlike(f"(?i){PLACEHOLDER_WORDS}"),
        "in_sample_path": contains_keyword(col("path"), SAMPLE_PATHS),
        "in_settings_path": contains_keyword(col("path"), SETTINGS_PATHS),
        "is_assigned": before.rlike(rf"{_ASSIGNMENT_PREFIX}\z"),
        "follows_secret_word": contains_keyword(before, SECRET_WORDS, r"[^a-z]*\z"),
        "follows_harmless_word": contains_keyword(
            before, NON_SECRET_WORDS, r"[^a-z]*\z"
        ),
        "near_secret_word": contains_keyword(before, SECRET_WORDS),
        "near_placeholder": contains_keyword(
            concat_ws(" ", before, "after"), PLACEHOLDER_WORDS
        ),
    }
    return {
        name: coalesce(expr.cast("double"), lit(0.0)) for name, expr in features.items()
    }


def _count_dictionary_chars(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the characters covered by dictionary words for each ``value_hash``."""
    lookahead_pattern = lit(f"(?=([a-z]{{0,{_LONGEST_WORD}}}))")
    values = (
        candidates.select("value")
        .distinct()
        .withColumn("value_hash", xxhash64("value"))
    )
    letter_runs = posexplode(regexp_extract_all(lower("value"), lookahead_pattern, 1))
    return (
        values.select("value_hash", letter_runs.alias("start", "letters"))
        .filter(F.length("letters") >= _SHORTEST_WORD)
        .withColumn("size", explode(sequence(lit(_SHORTEST_WORD), F.length("letters"))))
        .withColumn("word", F.left("letters", "size"))
        .join(stage_lookup(dictionary), "word", "left_semi")
        .withColumn("place", explode(F.expr("sequence(start, start + size - 1)")))
        .groupBy("value_hash")
        .agg(count_distinct("place").alias("covered"))
    )
