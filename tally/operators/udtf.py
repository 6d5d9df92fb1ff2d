"""The classifier for SQL users: table functions over reviews, and the
statements that train a model and score reviews with it.

Reviews are rows with ``label`` and ``text``, or rows of one variant object
that holds both. Two table functions read them in Arrow batches, with the alpha
tokenizer:

- ``review_word_counts(TABLE(reviews))``: words with their numbers in negative
  and positive reviews. Each batch gives partial counts, which the statement
  adds up, so nothing depends on how rows are split among tasks.
- ``review_words(TABLE(reviews))``: the reviews of class 0 and 4, each as one row
  with its text and one row for every word.

``TRAIN_STATEMENT`` returns a complete six-column model and ``SCORE_STATEMENT``
scores reviews with a stored one; both take table names as parameters:

    register_functions(spark)
    spark.sql(TRAIN_STATEMENT, {"reviews": "train_values"}).write.saveAsTable("model")
    spark.sql(SCORE_STATEMENT, {"reviews": "new_values", "model": "model"})

Likelihoods are kept at or above the session variable ``probability_floor``,
which ``SET VARIABLE probability_floor = 1e-9`` changes.

This module imports only the standard library, PyArrow and PySpark and is
pickled by value, so workers do not need the package installed.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udtf
from pyspark.sql.types import VariantVal

POLAR_LABELS = (0, 4)
#: Words that a task holds before handing them on, about.
OUTPUT_ROWS = 100_000

TRAIN_STATEMENT = """
WITH counts AS (
    SELECT word, sum(used_negative) AS used_negative, sum(used_positive) AS used_positive
    FROM review_word_counts(TABLE(SELECT * FROM IDENTIFIER(:reviews))) GROUP BY word
), totals AS (
    SELECT sum(used_negative) AS negative_count, sum(used_positive) AS positive_count, count(*) AS vocabulary FROM counts
)
SELECT word,
       greatest((used_negative + 1) / CAST(negative_count + vocabulary AS DOUBLE), probability_floor) AS prob_negative,
       greatest((used_positive + 1) / CAST(positive_count + vocabulary AS DOUBLE), probability_floor) AS prob_positive,
       negative_count, positive_count, negative_count + positive_count AS total_count
FROM counts CROSS JOIN totals  -- one row of totals
"""

# A review's own row carries a word that no model has (words hold no spaces), so
# that it stays with its words through the join, and no task gets all texts.
SCORE_STATEMENT = """
WITH known AS (
    SELECT document, max(text) AS text, max(label) AS label,
           array_sort(collect_list(CASE WHEN prob_negative IS NOT NULL THEN struct(position, prob_negative, prob_positive) END)) AS words
    FROM review_words(TABLE(SELECT * FROM IDENTIFIER(:reviews))) LEFT JOIN IDENTIFIER(:model) USING (word)
    GROUP BY document
), prior AS (
    SELECT any_value(negative_count) / CAST(any_value(total_count) AS DOUBLE) AS negative,
           any_value(positive_count) / CAST(any_value(total_count) AS DOUBLE) AS positive
    FROM IDENTIFIER(:model)
)
SELECT text, label,
       CASE WHEN negative * aggregate(words, 1D, (product, w) -> product * w.prob_positive)
               < positive * aggregate(words, 1D, (product, w) -> product * w.prob_negative) THEN 0
            WHEN negative IS NOT NULL THEN 4 END AS predicted_label
FROM known CROSS JOIN prior  -- one row of priors
"""

# Characters the alpha rule deletes after lowercasing: all but a-z and
# whitespace (Python's definition of whitespace for text).
_NON_ALPHA = re.compile(r"[^a-z\s]")


def alpha_tokens(text: str | None) -> list[str]:
    """Lowercase, delete all but a-z and whitespace, split on single spaces,
    drop empty pieces."""
    if text is None:
        return []
    return [t for t in _NON_ALPHA.sub("", text.lower()).split(" ") if t]


def _polar_reviews(batch: pa.RecordBatch) -> Iterator[tuple[int, str | None]]:
    """(label, text) of the reviews of class 0 and 4 in a batch."""
    if batch.num_columns == 1 and pa.types.is_struct(batch.schema.types[0]):
        rows = (VariantVal(v["value"], v["metadata"]).toPython() if v else {} for v in batch.column(0).to_pylist())
        found = ((row.get("label"), row.get("text")) for row in rows if isinstance(row, dict))
    else:
        found = zip(batch.column("label").to_pylist(), batch.column("text").to_pylist())
    return ((label, text) for label, text in found if label in POLAR_LABELS)


@arrow_udtf(returnType="word: string, used_negative: bigint, used_positive: bigint")
class ReviewWordCounts:
    """Per-word class counts of each batch."""

    def eval(self, batch):
        counts = {label: Counter() for label in POLAR_LABELS}
        for label, text in _polar_reviews(batch):
            counts[label].update(alpha_tokens(text))
        negative, positive = counts.values()
        words = list(negative | positive)
        yield pa.table({"word": pa.array(words, pa.string()), "used_negative": pa.array([negative[w] for w in words], pa.int64()),
                        "used_positive": pa.array([positive[w] for w in words], pa.int64())})


@arrow_udtf(returnType="document: bigint, text: string, label: int, position: int, word: string")
class ReviewWords:
    """Every polar review as a row of its lowercased text and label, followed
    by its words in order. Documents are numbered within the task."""

    def __init__(self):
        self.document = None

    def eval(self, batch):
        if self.document is None:
            self.document = TaskContext.get().partitionId() << 33
        rows = []
        for label, text in _polar_reviews(batch):
            self.document += 1
            rows.append((self.document, None if text is None else text.lower(), label, None, f" {self.document}"))
            rows += [(self.document, None, None, i, word) for i, word in enumerate(alpha_tokens(text))]
            if len(rows) >= OUTPUT_ROWS:
                yield self._table(rows)
                rows = []
        yield self._table(rows)

    @staticmethod
    def _table(rows):
        kinds = dict(document=pa.int64(), text=pa.string(), label=pa.int32(), position=pa.int32(), word=pa.string())
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})


def register_functions(spark: SparkSession, probability_floor: float = 1e-322) -> None:
    """Register both table functions for SQL callers, and declare the variable
    ``probability_floor`` unless the session has it."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.udtf.register("review_word_counts", ReviewWordCounts)
    spark.udtf.register("review_words", ReviewWords)
    try:
        spark.sql("SELECT session.probability_floor")
    except AnalysisException:
        spark.sql(f"DECLARE VARIABLE probability_floor DOUBLE DEFAULT DOUBLE('{probability_floor!r}')")
