"""Binary multinomial Naive Bayes over word tokens, as DataFrame plans.

Notation: ``c`` is class 0 (negative) or 4 (positive), ``n(w,c)`` counts
word ``w`` in documents of class ``c``, ``N(c)`` sums those counts and ``V``
is the number of distinct words over both classes.

- likelihood ``p(w,c) = (n(w,c) + 1) / (N(c) + V)`` (Laplace smoothing);
- prior ``prior(c) = N(c) / (N(0) + N(4))``: a share of *tokens*, not of
  documents, which is why MLlib's NaiveBayes is not used.

A model is two DataFrames: the per-word counts and one row of totals.
Training stores the counts in the checkpoint folder, so the model is
computed once however often it is used, and a lost executor does not send
scoring back to tokenizing the training set. The one row of totals is read
once and enters per-word expressions as literals, which Catalyst folds into
constants; the word table itself never leaves the executors.

Three decision rules are offered; they differ on purpose:

- ``linear``: ``L(c) = exp(sum ln max(p, floor))`` in doubles; 0 if
  ``prior(0)·L(0) > prior(4)·L(4)`` else 4. Long documents underflow both
  products to 0 and fall to class 4; documents with no known word are
  omitted.
- ``swapped``: running products in token order starting at 1.0, unknown
  words skipped; 0 if ``prior(0)·L(4) < prior(4)·L(0)`` else 4 (the priors
  are applied crosswise). Every document is kept.
- ``log``: ``S(c) = ln prior(c) + sum ln p(w,c)``; 0 if ``S(0) > S(4)``
  else 4, every document kept; no underflow. This is the default.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.corpus import NEGATIVE, POSITIVE, class_frequencies, documents, token_stream
from tally.session import fresh_location
from tally.sources.store import TableStore

PROBABILITY_FLOOR = 1e-322
RULES = ("linear", "swapped", "log")


def smoothed(used: Column, total: Column, vocabulary: Column, by: float = 1.0) -> Column:
    """A word's likelihood from its count, with every count raised by ``by``."""
    return (used + F.lit(by)) / (total + F.lit(by) * vocabulary)


@dataclass
class NaiveBayesModel:
    """Per-word class counts plus one row of totals.

    ``counts``: ``word, used_negative, used_positive``.
    ``totals``: one row ``negative_count, positive_count, total_count, vocabulary``.
    ``tokenizer``: the rule the model was trained with; scoring must use it too.
    ``smoothing``: what every word's count is raised by (1 is Laplace's rule).
    """

    counts: DataFrame
    totals: DataFrame
    tokenizer: str = "word"
    smoothing: float = 1.0
    _row: dict | None = field(default=None, repr=False, compare=False)

    def total_values(self) -> dict:
        """The totals row as plain values, read once."""
        if self._row is None:
            self._row = self.totals.first().asDict()
        return self._row

    def _total(self, name: str) -> Column:
        value = self.total_values()[name]
        return F.lit(value).cast("long")

    def likelihoods(self, floor: float | None = None) -> DataFrame:
        """``word, prob_negative, prob_positive``; clamped below at ``floor``
        when one is given."""
        neg = smoothed(F.col("used_negative"), self._total("negative_count"), self._total("vocabulary"), self.smoothing)
        pos = smoothed(F.col("used_positive"), self._total("positive_count"), self._total("vocabulary"), self.smoothing)
        if floor is not None:
            neg, pos = F.greatest(neg, F.lit(floor)), F.greatest(pos, F.lit(floor))
        return self.counts.select("word", neg.alias("prob_negative"), pos.alias("prob_positive"))

    def priors(self) -> DataFrame:
        """One row ``negative_proportion, positive_proportion``; both null
        when the model saw no tokens."""
        t = self.totals
        return t.select(
            F.try_divide(F.col("negative_count").cast("double"), F.col("total_count")).alias("negative_proportion"),
            F.try_divide(F.col("positive_count").cast("double"), F.col("total_count")).alias("positive_proportion"))

    def table(self, floor: float | None = None) -> DataFrame:
        """The six-column model: likelihoods plus ``negative_count``,
        ``positive_count`` and ``total_count`` repeated on every row."""
        return self.likelihoods(floor).select(
            "*",
            self._total("negative_count").alias("negative_count"),
            self._total("positive_count").alias("positive_count"),
            self._total("total_count").alias("total_count"))

    def prior_columns(self) -> tuple[Column, Column]:
        """Scalar ``prior(0)``, ``prior(4)`` columns (null for an empty model)."""
        total = self._total("total_count").cast("double")
        return (F.try_divide(self._total("negative_count").cast("double"), total),
                F.try_divide(self._total("positive_count").cast("double"), total))


def totals_of(counts: DataFrame) -> DataFrame:
    """One row of model totals from per-word counts."""
    return counts.agg(
        F.coalesce(F.sum("used_negative"), F.lit(0)).cast("long").alias("negative_count"),
        F.coalesce(F.sum("used_positive"), F.lit(0)).cast("long").alias("positive_count"),
        F.coalesce(F.sum(F.col("used_negative") + F.col("used_positive")), F.lit(0)).cast("long")
        .alias("total_count"),
        F.count(F.lit(1)).alias("vocabulary"))


def model_from_counts(counts: DataFrame, tokenizer: str = "word") -> NaiveBayesModel:
    return NaiveBayesModel(counts, totals_of(counts), tokenizer)


def fit(reviews: DataFrame, tokenizer: str = "word") -> NaiveBayesModel:
    """Train on the kept (label 0 or 4) rows of ``reviews``. The per-word
    counts are stored before the model is used."""
    return model_from_counts(store_counts(class_frequencies(documents(reviews, tokenizer))), tokenizer)


def store_counts(counts: DataFrame) -> DataFrame:
    """Write per-word counts to the shared folder and return the stored rows.
    Totals and likelihoods then read files instead of counting again, and
    joins are planned by the files' size."""
    spark = counts.sparkSession
    return TableStore(spark, fresh_location(spark, "model")).write(counts, "word_counts")


def model_from_table(table: DataFrame, tokenizer: str = "word") -> NaiveBayesModel:
    """Rebuild a scoring model from a stored six-column model table.

    The stored likelihoods are used as they are; totals come from the first
    row, which repeats them."""
    counts = table.select("word", "prob_negative", "prob_positive")
    totals = table.limit(1).select("negative_count", "positive_count", "total_count",
                                   F.lit(None).cast("long").alias("vocabulary"))
    return _StoredModel(counts, totals, tokenizer)


class _StoredModel(NaiveBayesModel):
    """A model whose likelihoods were stored rather than counted."""

    def likelihoods(self, floor: float | None = None) -> DataFrame:
        neg, pos = F.col("prob_negative"), F.col("prob_positive")
        if floor is not None:
            neg, pos = F.greatest(neg, F.lit(floor)), F.greatest(pos, F.lit(floor))
        return self.counts.select("word", neg.alias("prob_negative"), pos.alias("prob_positive"))


# ---------------------------------------------------------------- scoring


def scored_documents(reviews: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Kept rows of ``reviews`` as documents tokenized with the model's rule."""
    return documents(reviews, model.tokenizer)


def token_likelihoods(docs: DataFrame, model: NaiveBayesModel,
                      floor: float = PROBABILITY_FLOOR) -> DataFrame:
    """Every known token occurrence with both class likelihoods, clamped
    below at ``floor``: ``doc_key, id, label, word, prob_negative,
    prob_positive``. Unknown words drop (inner join). The join is left to
    adaptive execution: broadcast when the model turns out small, otherwise
    a shuffle join whose hot words are split across tasks."""
    return attach_likelihoods(token_stream(docs), model, floor)


def attach_likelihoods(tokens: DataFrame, model: NaiveBayesModel,
                       floor: float | None = PROBABILITY_FLOOR) -> DataFrame:
    """A token stream (``doc_key, id, label, word``) joined to the model's
    likelihoods; unknown words drop."""
    return tokens.join(model.likelihoods(floor), "word")


def _log_sums(known: DataFrame, keys=("doc_key",)) -> DataFrame:
    return (known.groupBy(*keys)
            .agg(F.sum(F.log("prob_negative")).alias("log_negative"),
                 F.sum(F.log("prob_positive")).alias("log_positive"),
                 F.count(F.lit(1)).alias("known_tokens")))


def doc_likelihoods_from_tokens(token_probs: DataFrame) -> DataFrame:
    """Per document of a token-likelihood table: ``doc_key, id, label,
    log_negative, log_positive, negative_prob, positive_prob,
    known_tokens``; the products are ``exp`` of the log sums, so they are
    0.0 once a sum falls below about -745. The token rows carry ``id`` and
    ``label``, so grouping needs no join back to the documents."""
    sums = _log_sums(token_probs, ("doc_key", "id", "label"))
    return sums.select("doc_key", "id", "label", "log_negative", "log_positive",
                       F.exp("log_negative").alias("negative_prob"),
                       F.exp("log_positive").alias("positive_prob"),
                       "known_tokens")


def doc_likelihoods(docs: DataFrame, model: NaiveBayesModel,
                    floor: float = PROBABILITY_FLOOR) -> DataFrame:
    """Per document with at least one known token (see
    :func:`doc_likelihoods_from_tokens`)."""
    return doc_likelihoods_from_tokens(token_likelihoods(docs, model, floor))


def linear_rule(doc_lik: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """``doc_key, id, label, prediction`` from document likelihoods under
    the product rule (ties, including two zero products, give 4)."""
    prior_neg, prior_pos = model.prior_columns()
    negative_wins = (prior_neg * F.col("negative_prob")) > (prior_pos * F.col("positive_prob"))
    return doc_lik.select("doc_key", "id", "label",
                          F.when(negative_wins, F.lit(NEGATIVE)).otherwise(F.lit(POSITIVE)).alias("prediction"))


def predict_linear(docs: DataFrame, model: NaiveBayesModel,
                   floor: float = PROBABILITY_FLOOR) -> DataFrame:
    """``doc_key, id, label, prediction`` under the product rule; documents
    without a known token are omitted."""
    return linear_rule(doc_likelihoods(docs, model, floor), model)


def _ln(x: Column) -> Column:
    """Natural log with ``ln 0 = -inf`` (Spark's ``log`` gives null there)."""
    return F.when(x > 0, F.log(x)).when(x == 0, F.lit(float("-inf")))


def _extra_columns(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_key", "id", "label", "tokens")]


def all_token_likelihoods(docs: DataFrame, model: NaiveBayesModel, with_position: bool = False,
                          floor: float | None = None) -> DataFrame:
    """Every token occurrence with both likelihoods, null where the model
    lacks the word; a document without tokens gives one row with a null
    word, so grouping these rows by ``doc_key`` keeps every document
    without a second pass over the documents."""
    extra = _extra_columns(docs)
    if with_position:
        gen = [F.posexplode_outer("tokens").alias("pos", "word")]
    else:
        gen = [F.explode_outer("tokens").alias("word")]
    toks = docs.select("doc_key", "id", "label", *extra, *gen)
    return toks.join(model.likelihoods(floor), "word", "left")


def _per_document(rows: DataFrame, extra: list[str], *aggs: Column) -> DataFrame:
    """One row per document: its key columns, its extra columns (constant
    within a document) and ``aggs``. A document's rows come from one input
    row, so the map-side partial aggregation already reduces them to one row
    per document and task."""
    return rows.groupBy("doc_key", "id", "label").agg(*[F.any_value(c).alias(c) for c in extra], *aggs)


def predict_log(docs: DataFrame, model: NaiveBayesModel, count_known: bool = False) -> DataFrame:
    """``doc_key, id, label, prediction, score_negative, score_positive``
    under the log rule, every document kept. A document without a known
    token scores its log priors only, so the larger prior wins.
    ``count_known`` adds ``known_tokens``, how many of its tokens the model has."""
    prior_neg, prior_pos = model.prior_columns()
    extra = _extra_columns(docs)
    scored = _per_document(all_token_likelihoods(docs, model), extra,
                           F.sum(F.log("prob_negative")).alias("log_negative"),
                           F.sum(F.log("prob_positive")).alias("log_positive"),
                           F.count("prob_negative").alias("known_tokens"))
    s_neg = _ln(prior_neg) + F.coalesce(F.col("log_negative"), F.lit(0.0))
    s_pos = _ln(prior_pos) + F.coalesce(F.col("log_positive"), F.lit(0.0))
    return (scored
            .select("doc_key", "id", "label", *extra, *(["known_tokens"] if count_known else []), s_neg.alias("score_negative"),
                    s_pos.alias("score_positive"))
            .withColumn("prediction",
                        F.when(F.col("score_negative") > F.col("score_positive"), F.lit(NEGATIVE))
                        .when(F.col("score_negative").isNull() | F.col("score_positive").isNull(),
                              F.lit(None).cast("int"))
                        .otherwise(F.lit(POSITIVE))))


def _running_product(field: str) -> Column:
    return F.aggregate("_known", F.lit(1.0), lambda acc, t: acc * t[field])


def _known_in_order() -> Column:
    """A document's known tokens' likelihoods sorted by position."""
    known = F.when(F.col("prob_negative").isNotNull(), F.struct("pos", "prob_negative", "prob_positive"))
    return F.array_sort(F.collect_list(known)).alias("_known")


def predict_swapped(docs: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """``doc_key, id, label, prediction`` under the table-function rule.

    Each document's known tokens are gathered back in text order (a
    document's tokens already lived in one row, so the list is bounded by
    that row) and multiplied left to right, reproducing the running
    product's rounding and gradual underflow exactly."""
    prior_neg, prior_pos = model.prior_columns()
    extra = _extra_columns(docs)
    scored = _per_document(all_token_likelihoods(docs, model, with_position=True), extra, _known_in_order())
    l_neg = _running_product("prob_negative")
    l_pos = _running_product("prob_positive")
    negative_wins = (prior_neg * l_pos) < (prior_pos * l_neg)
    return scored.select("doc_key", "id", "label", *extra,
                         F.when(negative_wins, F.lit(NEGATIVE))
                         .when(prior_neg.isNull(), F.lit(None).cast("int"))
                         .otherwise(F.lit(POSITIVE)).alias("prediction"))


def predict(reviews: DataFrame, model: NaiveBayesModel, rule: str = "log") -> DataFrame:
    """Score the kept rows of ``reviews``: ``id, label, prediction`` (plus
    the two scores for the log rule)."""
    docs = scored_documents(reviews, model)
    if rule == "log":
        return predict_log(docs, model).drop("doc_key")
    if rule == "linear":
        return predict_linear(docs, model).drop("doc_key")
    if rule == "swapped":
        return predict_swapped(docs, model).drop("doc_key")
    raise ValueError(f"unknown rule {rule!r}; expected one of {RULES}")


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``total_predictions, correct_predictions,
    accuracy_percentage`` (null when there are no predictions)."""
    return (predictions
            .agg(F.count(F.lit(1)).alias("total_predictions"),
                 F.count_if(F.col(prediction) == F.col(label)).alias("correct_predictions"))
            .select("total_predictions", "correct_predictions",
                    F.try_divide(F.col("correct_predictions") * 100.0, F.col("total_predictions"))
                    .alias("accuracy_percentage")))


def _clamped(name: str, floor: Column) -> Column:
    """A likelihood raised to ``floor``; null (an unknown word) stays null,
    which ``greatest`` alone would turn into the floor."""
    return F.when(F.col(name).isNotNull(), F.greatest(F.col(name), floor))


def score_all_rules(docs: DataFrame, model: NaiveBayesModel,
                    floor: float = PROBABILITY_FLOOR) -> DataFrame:
    """The three rules' predictions for every document from one pass over
    its tokens: ``doc_key, id, label, linear, swapped, log_rule``
    (``linear`` is null where that rule omits the document), ``n_tokens``
    and ``known_tokens``."""
    prior_neg, prior_pos = model.prior_columns()
    fl = F.lit(floor)
    sized = docs.select("doc_key", "id", "label", "tokens", F.size("tokens").alias("n_tokens"))
    scored = _per_document(
        all_token_likelihoods(sized, model, with_position=True), ["n_tokens"],
        F.sum(F.log(_clamped("prob_negative", fl))).alias("lin_neg"),
        F.sum(F.log(_clamped("prob_positive", fl))).alias("lin_pos"),
        F.sum(F.log("prob_negative")).alias("log_negative"),
        F.sum(F.log("prob_positive")).alias("log_positive"),
        F.count("prob_negative").alias("known_tokens"),
        _known_in_order())
    linear = (F.when(F.col("known_tokens") == 0, F.lit(None).cast("int"))
              .when((prior_neg * F.exp("lin_neg")) > (prior_pos * F.exp("lin_pos")), F.lit(NEGATIVE))
              .otherwise(F.lit(POSITIVE)))
    l_neg = _running_product("prob_negative")
    l_pos = _running_product("prob_positive")
    swapped = (F.when((prior_neg * l_pos) < (prior_pos * l_neg), F.lit(NEGATIVE))
               .when(prior_neg.isNull(), F.lit(None).cast("int")).otherwise(F.lit(POSITIVE)))
    s_neg = _ln(prior_neg) + F.coalesce(F.col("log_negative"), F.lit(0.0))
    s_pos = _ln(prior_pos) + F.coalesce(F.col("log_positive"), F.lit(0.0))
    log_rule = (F.when(s_neg > s_pos, F.lit(NEGATIVE))
                .when(s_neg.isNull() | s_pos.isNull(), F.lit(None).cast("int")).otherwise(F.lit(POSITIVE)))
    return scored.select("doc_key", "id", "label", linear.alias("linear"), swapped.alias("swapped"),
                         log_rule.alias("log_rule"), "n_tokens", "known_tokens")


def cross_validate(reviews: DataFrame, folds: int = 5, tokenizer: str = "word",
                   smoothings: Sequence[float] = (1.0,)) -> DataFrame:
    """Cross-validation of the log rule: fold = ``review_id`` mod ``folds``; each
    fold is scored by a model trained on the other folds. Returns ``fold,
    smoothing, total_predictions, correct_predictions`` for every pair.

    All fold models come from one pass over the training tokens: per word,
    the count in each fold and in total are aggregated together, and a
    fold's model is the total minus that fold (``folds`` rows per word, a
    fixed multiple of the vocabulary). The per-fold totals table has
    ``folds`` rows, so it is broadcast. All smoothing strengths share the
    counts and the join: a word carries its log likelihoods under each, and
    a document sums them side by side.
    """
    docs = documents(reviews, tokenizer).withColumn("fold", F.pmod(F.col("id"), F.lit(folds)).cast("int"))
    toks = docs.select("doc_key", "fold", "label", F.explode("tokens").alias("word"))

    def in_fold(f: int, label: int) -> Column:
        return F.sum(F.when((F.col("fold") == f) & (F.col("label") == label), 1).otherwise(0)).cast("long")

    aggs = [F.sum(F.when(F.col("label") == NEGATIVE, 1).otherwise(0)).cast("long").alias("t_neg"),
            F.sum(F.when(F.col("label") == POSITIVE, 1).otherwise(0)).cast("long").alias("t_pos")]
    for f in range(folds):
        aggs += [in_fold(f, NEGATIVE).alias(f"f{f}_neg"), in_fold(f, POSITIVE).alias(f"f{f}_pos")]
    per_word = toks.groupBy("word").agg(*aggs)
    fold_counts = per_word.select("word", F.inline(F.array(*[
        F.struct(F.lit(f).alias("fold"),
                 (F.col("t_neg") - F.col(f"f{f}_neg")).alias("used_negative"),
                 (F.col("t_pos") - F.col(f"f{f}_pos")).alias("used_positive"))
        for f in range(folds)]))).where((F.col("used_negative") + F.col("used_positive")) > 0)
    fold_totals = fold_counts.groupBy("fold").agg(
        F.sum("used_negative").alias("n_neg"), F.sum("used_positive").alias("n_pos"),
        F.count(F.lit(1)).alias("vocab"))
    each = range(len(smoothings))
    logs = [F.log(smoothed(F.col(used), F.col(total), F.col("vocab"), by)).alias(f"{name}{i}")
            for i, by in enumerate(smoothings)
            for name, used, total in (("neg", "used_negative", "n_neg"), ("pos", "used_positive", "n_pos"))]
    fold_models = fold_counts.join(F.broadcast(fold_totals), "fold").select("fold", "word", *logs)
    every_doc = docs.select("doc_key", "fold", "label", F.explode_outer("tokens").alias("word"))
    sums = (every_doc.join(fold_models, ["fold", "word"], "left").groupBy("doc_key", "fold", "label")
            .agg(*[F.sum(f"{name}{i}").alias(f"{name}{i}") for i in each for name in ("neg", "pos")]))
    priors = fold_totals.select(
        "fold",
        _ln(F.try_divide(F.col("n_neg").cast("double"), F.col("n_neg") + F.col("n_pos"))).alias("lp_neg"),
        _ln(F.try_divide(F.col("n_pos").cast("double"), F.col("n_neg") + F.col("n_pos"))).alias("lp_pos"))
    scored = sums.join(F.broadcast(priors), "fold", "left")

    def correct(i: int) -> Column:
        s_neg = F.col("lp_neg") + F.coalesce(F.col(f"neg{i}"), F.lit(0.0))
        s_pos = F.col("lp_pos") + F.coalesce(F.col(f"pos{i}"), F.lit(0.0))
        return F.count_if(F.col("label") == F.when(s_neg > s_pos, F.lit(NEGATIVE)).when(s_neg <= s_pos, F.lit(POSITIVE)))
    hits = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("total_predictions"), *[correct(i).alias(f"correct{i}") for i in each])
    every_fold = docs.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold"))
    return every_fold.join(hits, "fold", "left").na.fill(0).select("fold", "total_predictions", F.inline(F.array(*[
        F.struct(F.lit(float(by)).alias("smoothing"), F.col(f"correct{i}").alias("correct_predictions"))
        for i, by in enumerate(smoothings)])))


def kfold_accuracy(reviews: DataFrame, folds: int = 5, tokenizer: str = "word") -> DataFrame:
    """Cross-validated accuracy of the log rule, a row per fold."""
    return cross_validate(reviews, folds, tokenizer).select(
        "fold", "total_predictions", "correct_predictions",
        F.try_divide(F.col("correct_predictions") * 100.0, F.col("total_predictions")).alias("accuracy_percentage"))


def top_words(model: NaiveBayesModel, k: int = 20) -> DataFrame:
    """The ``k`` most indicative words per class by log likelihood ratio:
    ``label, rank, word, score``, ties broken by word. Each class is a
    top-k taken per partition and merged, never a sort of the whole
    vocabulary in one task."""
    lik = model.likelihoods()
    ratio = F.log("prob_negative") - F.log("prob_positive")
    out = None
    for label, score in ((NEGATIVE, ratio), (POSITIVE, -ratio)):
        top = (lik.select("word", score.alias("score"))
               .orderBy(F.col("score").desc(), F.col("word")).limit(k)
               .select(F.lit(label).alias("label"), "word", "score"))
        out = top if out is None else out.unionByName(top)
    ranked = out.withColumn("rank", F.row_number().over(
        Window.partitionBy("label").orderBy(F.col("score").desc(), F.col("word"))).cast("int"))
    return ranked.select("label", "rank", "word", "score")


def class_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class 0 and 4: ``support`` (rows of that label), ``predicted``,
    ``true_positive``, ``precision``, ``recall`` and ``f1`` (null where a
    denominator is 0), from one aggregation over the predictions."""
    aggs = []
    for c in (NEGATIVE, POSITIVE):
        aggs += [F.count_if(F.col(label) == c).alias(f"s{c}"), F.count_if(F.col(prediction) == c).alias(f"p{c}"),
                 F.count_if((F.col(label) == c) & (F.col(prediction) == c)).alias(f"t{c}")]
    counts = predictions.agg(*aggs)
    per_class = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(f"s{c}").alias("support"), F.col(f"p{c}").alias("predicted"),
                 F.col(f"t{c}").alias("true_positive")) for c in (NEGATIVE, POSITIVE)])))
    precision = F.try_divide(F.col("true_positive").cast("double"), F.col("predicted"))
    recall = F.try_divide(F.col("true_positive").cast("double"), F.col("support"))
    return (per_class.withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall"))))


def length_bucket(n: Column) -> Column:
    """The largest power of two not above ``n`` (0 for 0): the bucket of a
    document with ``n`` tokens, from the bit length of ``n`` so the bucket
    is exact."""
    return F.when(n <= 0, F.lit(0).cast("long")).otherwise(
        F.pow(F.lit(2.0), F.length(F.bin(n.cast("long"))) - 1).cast("long"))
