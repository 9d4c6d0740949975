"""Text quality scores from a sparse ensemble of rules.

Shallow trees propose rules: every path from a root to a node is a conjunction of bounds on
text statistics. A logistic regression with lasso penalty keeps the few rules that matter.
The result is a Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clickflow.llm.blocks import text_blocks, texts_of
from clickflow.session import ensure_checkpoint_dir

STATISTICS = ["log_chars", "log_words", "word_chars", "upper", "digits", "symbols", "beyond_ascii", "spaces", "words_distinct",
              "words_doubled", "lines_distinct", "line_words", "word_ends_marked", "bars"]
_BYTE_CLASSES = np.zeros((256, 5))
for _i, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~", bytes(range(192, 256)), b" \t\r\n")):
    _BYTE_CLASSES[list(_chars), _i] = 1


def statistics(text: str) -> tuple[float, ...]:
    """The values of STATISTICS for one text; all zero for an empty one."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    lines, n, chars = [x for x in text.split("\n") if x], len(words), len(text)
    marked = sum(not w[-1].isalnum() and w[-1] not in ".," for w in words)
    return (np.log1p(chars), np.log1p(n), sum(map(len, words)) / n, *(counts @ _BYTE_CLASSES / chars), len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)), marked / n, words.count("|") / n)


def _measured(block: pa.RecordBatch, column: str) -> list[pa.Array]:
    """A column for each of STATISTICS."""
    return list(map(pa.array, np.array([statistics(t) for t in texts_of(block, column)], np.float64).reshape(-1, len(STATISTICS)).T))


def with_statistics(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the text statistics of whole texts, null read as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*(block.column(k) for k in keep), *_measured(block, "_text")], [*keep, *STATISTICS])

    schema = StructType([*docs.select(*keep).schema, *(StructField(s, DoubleType()) for s in STATISTICS)])
    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, schema)


Rule = tuple[tuple[str, str, float], ...]


@dataclass
class RuleScore:
    """Weighted rules over text statistics; ``column()`` is the probability of label 1."""

    intercept: float
    weights: dict[Rule, float]

    def column(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    """The conjunction of a rule's bounds as a column."""
    out = F.lit(True)
    for name, side, bound in rule:
        out = out & (F.col(name) <= bound if side == "<=" else F.col(name) > bound)
    return out


def _paths(node, path: dict[tuple[str, str], float]) -> Iterator[Rule]:
    if path:
        yield tuple((name, side, bound) for (name, side), bound in sorted(path.items()))
    if node.subtreeDepth():
        name, bound = STATISTICS[node.split().featureIndex()], node.split().threshold()
        # Below another bound on the same side, only the tighter one counts.
        yield from _paths(node.leftChild(), path | {(name, "<="): min(bound, path.get((name, "<="), bound))})
        yield from _paths(node.rightChild(), path | {(name, ">"): max(bound, path.get((name, ">"), bound))})


def fit_rules(labelled: DataFrame, label_col: str = "label", max_rows: int = 50_000, trees: int = 20, depth: int = 3,
              penalty: float = 0.001, seed: int = 7) -> RuleScore:
    """Learn rules from rows with STATISTICS and a 0/1 label; rows with another label are left out.

    At most about ``max_rows`` rows are used, chosen by a hash of their statistics. Without
    rows of both labels the score is the share of label 1 among them (0.5 without any).
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("double").alias("label"), *STATISTICS)
    n, mean = rows.agg(F.count("*"), F.mean("label")).first()
    if not n or mean in (0.0, 1.0):
        share = min(max(0.5 if mean is None else mean, 0.001), 0.999)
        return RuleScore(float(np.log(share / (1 - share))), {})
    rows = rows.where(F.expr(f"pmod(xxhash64({', '.join(STATISTICS)}), {n}) < {max_rows}"))
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="all").transform(rows).coalesce(6).cache()
    forest = RandomForestClassifier(featuresCol="all", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(rows)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in _paths(tree._java_obj.rootNode(), {})))
    if not rules:
        rows.unpersist()
        return RuleScore(float(np.log(mean / (1 - mean))), {})
    named = rows.select("label", *[holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    vectors = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="rules").transform(named).select("label", "rules").cache()
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(vectors)
    rows.unpersist()
    vectors.unpersist()
    return RuleScore(lasso.intercept, {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray()) if w})


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> RuleScore:
    """Learn rules from ``labels`` (doc_id, quality) of the documents that aren't held out."""
    stats = with_statistics(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(~held_out()))
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label"))
    return fit_rules(stats.join(marks, "doc_id"), max_rows=max_rows)


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` (with columns doc_id and text, and any others) without the rows whose quality score is below ``threshold``."""
    score = fit_quality(docs, labels).column()

    def run(texts: pa.Array) -> pa.Array:
        blocks = text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text")
        parts = [pa.StructArray.from_arrays(_measured(block, "text"), STATISTICS) for block in blocks]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(s, pa.float64()) for s in STATISTICS]))

    # Only texts go to Python and only numbers come back. A column of the documents may have the name of a statistic.
    measured = F.arrow_udf(run, StructType([StructField(s, DoubleType()) for s in STATISTICS]))("text")
    return (docs.select(F.struct("*").alias("document"), measured.alias("measured")).select("document", "measured.*")
            .where(score >= threshold).select("document.*"))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = 50_000) -> DataFrame:
    """Score whole texts: doc_id, held_out, score (0 to 1, higher for label 1) and predicted (1 from ``threshold`` on).

    Learns from ``labels`` (doc_id, quality) of documents that aren't held out. Only text
    statistics enter the score. Rows with a null id are scored but teach nothing. Null
    labels are left out and repeated ones count as often as they occur. Null and empty
    texts are scored alike. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stats = with_statistics(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).checkpoint()
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label"))
    score = fit_rules(stats.where(~held_out()).join(marks, "doc_id"), max_rows=max_rows).column()
    return (stats.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
