"""Corpus jobs over the training reviews: tokenizing, filtering, ids,
per-document and per-word counts, vocabulary size and data-quality checks.

Each job takes a folder of tables (the folder picks the data set) and
returns a DataFrame. Jobs that store tables also take an output location;
without one they write under a fresh folder of the session's shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.text import alpha_tokens, register_clean_string, word_tokens
from tally.operators import corpus
from tally.session import fresh_location, spread_input
from tally.sources.store import TableStore, materialize
from tally.sources.tables import read_reviews
from tally.sources.variant import REVIEW_FIELDS, extract_fields, to_variant_rows


def tokenize_word(spark: SparkSession, folder: str) -> DataFrame:
    """Every training row (no label filter) with its word-rule tokens."""
    reviews = read_reviews(spark, folder)
    return reviews.select("review_id", word_tokens("text").alias("tokens"))


def tokenize_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """Every training row (no label filter) with its alpha-rule tokens."""
    reviews = read_reviews(spark, folder)
    return reviews.select("review_id", alpha_tokens("text").alias("tokens"))


def clean_string(spark: SparkSession, folder: str) -> DataFrame:
    """Every training row's text through the SQL-callable cleaner
    ``clean_string``: non-word runs to one space, lowercased."""
    register_clean_string(spark)
    reviews = read_reviews(spark, folder)
    return reviews.select("review_id", F.call_function("clean_string", F.col("text")).alias("clean_text"))


def label_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of the two polar classes, unchanged."""
    return corpus.keep_labels(read_reviews(spark, folder))


def prepare_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The kept, word-tokenized training corpus ``(id, label, tokens)``."""
    return corpus.prepare_corpus(read_reviews(spark, folder))


def bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per kept training document and word."""
    return corpus.bag_of_words(corpus.documents(read_reviews(spark, folder)))


def class_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Per-word occurrences in negative and positive kept training rows."""
    return corpus.class_frequencies(corpus.documents(read_reviews(spark, folder)))


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence of the kept held-out reviews."""
    docs = corpus.documents(read_reviews(spark, folder, "review_test"))
    return corpus.token_stream(docs).select("id", "label", "word")


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids 1..n over kept training rows, label descending then review_id."""
    return corpus.assign_review_ids(read_reviews(spark, folder))


def _tokens_both_rules(reviews: DataFrame) -> DataFrame:
    """Distinct tokens with a flag per tokenizer that produced them."""
    kept = spread_input(corpus.keep_labels(reviews).select("text"))
    words = kept.select(F.explode(word_tokens("text")).alias("token"), F.lit(1).alias("w"), F.lit(0).alias("a"))
    alphas = kept.select(F.explode(alpha_tokens("text")).alias("token"), F.lit(0).alias("w"), F.lit(1).alias("a"))
    return (words.unionByName(alphas).groupBy("token")
            .agg(F.max("w").alias("in_word"), F.max("a").alias("in_alpha")))


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct-token counts of kept training rows under each
    tokenizer, and how many tokens both produce."""
    flags = _tokens_both_rules(read_reviews(spark, folder))
    sizes = flags.agg(F.sum("in_word").cast("long").alias("word"),
                      F.sum("in_alpha").cast("long").alias("alpha"),
                      F.count_if((F.col("in_word") == 1) & (F.col("in_alpha") == 1)).alias("shared"))
    return sizes.select(F.inline(F.array(
        F.struct(F.lit("word").alias("tokenizer"), F.coalesce("word", F.lit(0)).alias("vocabulary"),
                 F.col("shared")),
        F.struct(F.lit("alpha").alias("tokenizer"), F.coalesce("alpha", F.lit(0)).alias("vocabulary"),
                 F.col("shared")))))


def approx_vocabulary_size(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct word tokens of kept training rows (HyperLogLog++,
    relative standard deviation ``rsd``); one small sketch per task is
    merged, so no word list is ever gathered."""
    docs = corpus.documents(read_reviews(spark, folder))
    return (corpus.token_stream(docs)
            .agg(F.approx_count_distinct("word", rsd).cast("long").alias("vocabulary")))


#: Words that a sketch of frequent words tracks, at most.
SKETCH_WORDS = 20_000


def approx_top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Estimated ``k`` most frequent word tokens of kept training rows with
    their counts. Each task keeps one sketch of at most ``SKETCH_WORDS``
    words and only sketches are merged, so the vocabulary is never shuffled.
    A count is off by less than a thousandth of all tokens."""
    docs = corpus.documents(read_reviews(spark, folder))
    top = corpus.token_stream(docs).agg(F.expr(f"approx_top_k(word, {int(k)}, {SKETCH_WORDS})").alias("top"))
    return top.select(F.inline("top").alias("word", "approx_count"))


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per label (null included): rows, distinct ids, word tokens, the
    largest token count of a row and rows without tokens."""
    reviews = spread_input(read_reviews(spark, folder))
    sized = reviews.select("label", "review_id", F.size(word_tokens("text")).alias("n"))
    return (sized.groupBy("label")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("review_id").alias("distinct_ids"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tokens"),
                 F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_tokens"),
                 F.count_if(F.col("n") == 0).alias("empty_rows")))


def review_status(reviews: DataFrame) -> DataFrame:
    """Each row with ``status``: ``null_label``, ``other_label``,
    ``no_tokens`` or ``kept``."""
    return reviews.withColumn(
        "status",
        F.when(F.col("label").isNull(), F.lit("null_label"))
        .when(~F.col("label").isin(*corpus.POLAR_LABELS), F.lit("other_label"))
        .when(F.size(word_tokens("text")) == 0, F.lit("no_tokens"))
        .otherwise(F.lit("kept")))


def run_review_quality_check(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Route every training row to a clean table (``kept``) or to a
    quarantine table with its reason; returns ``review_id, status`` of
    every row. The statuses are stored once and both tables are cut from
    the stored copy, so the input is read and checked a single time."""
    store = TableStore(spark, output)
    checked = store.write(review_status(read_reviews(spark, folder)), "checked")
    store.write(checked.where(F.col("status") == "kept").drop("status"), "clean")
    store.write(checked.where(F.col("status") != "kept"), "quarantine")
    return checked.select("review_id", "status")


def review_quality_check(spark: SparkSession, folder: str) -> DataFrame:
    return run_review_quality_check(spark, folder, fresh_location(spark, "review_quality_check"))


def review_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct training row, nulls compared as equal."""
    return read_reviews(spark, folder).distinct()


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts (exact bytes, null left out) held by two or more review ids,
    with the number of ids and of distinct non-null labels.

    Hashes that two ids share are found first, from small rows reduced in
    each task. Only texts of such a hash are then grouped and compared."""
    reviews = read_reviews(spark, folder).where(F.col("text").isNotNull()).withColumn("hash", F.xxhash64("text"))
    shared = (reviews.groupBy("hash").agg(F.min("review_id").alias("low"), F.max("review_id").alias("high"))
              .where("low < high").select("hash"))
    per_text = (reviews.join(shared, "hash", "left_semi").groupBy("text")
                .agg(F.count_distinct("review_id").alias("review_ids"),
                     F.count_distinct("label").alias("labels")))
    return per_text.where(F.col("review_ids") >= 2)


def run_review_variant_load(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Store each training row as one semi-structured object in a table,
    then read its typed fields back."""
    store = TableStore(spark, output)
    stored = store.write(to_variant_rows(read_reviews(spark, folder)), "review_variants")
    return extract_fields(stored, REVIEW_FIELDS)


def review_variant_load(spark: SparkSession, folder: str) -> DataFrame:
    return run_review_variant_load(spark, folder, fresh_location(spark, "review_variant_load"))


CORPUS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
])


def run_materialize_table(spark: SparkSession, folder: str, name: str = "clean_train",
                          location: str | None = None) -> DataFrame:
    """Create or replace catalog table ``name`` from the kept corpus,
    renamed and cast by position to ``(id, label, tokens)``."""
    query = corpus.prepare_corpus(read_reviews(spark, folder))
    return materialize(query, name, CORPUS_SCHEMA, location)


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    return run_materialize_table(spark, folder, location=fresh_location(spark, "materialize_table"))


# ------------------------------------------------------------------ DuckDB
# DuckDB statements over the same tables, stating each job's answer
# independently of the DataFrame plans.

WORD_TOKENS_SQL = ("coalesce(list_filter(string_split(lower(regexp_replace({t}, '[^A-Za-z0-9_]+', ' ', 'g')),"
                   " ' '), lambda w: w <> ''), [])")
# Python's whitespace for text, spelled out for RE2.
ALPHA_KEEP_SQL = ("[^a-z\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
                  "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")
ALPHA_TOKENS_SQL = ("coalesce(list_filter(string_split(regexp_replace(lower({t}), '" + ALPHA_KEEP_SQL
                    + "', '', 'g'), ' '), lambda w: w <> ''), [])")


def word_tokens_sql(text: str = "text") -> str:
    return WORD_TOKENS_SQL.replace("{t}", text)


def alpha_tokens_sql(text: str = "text") -> str:
    return ALPHA_TOKENS_SQL.replace("{t}", text)


KEPT_TRAIN_SQL = ("SELECT row_number() OVER () AS doc, review_id AS id, label, business_id, "
                  + word_tokens_sql() + " AS tokens FROM {table} WHERE label IN (0, 4)")

TOKENIZE_WORD_SQL = f"SELECT review_id, {word_tokens_sql()} AS tokens FROM review_train"
TOKENIZE_ALPHA_SQL = f"SELECT review_id, {alpha_tokens_sql()} AS tokens FROM review_train"
CLEAN_STRING_SQL = ("SELECT review_id, lower(regexp_replace(text, '[^A-Za-z0-9_]+', ' ', 'g')) AS clean_text "
                    "FROM review_train")
LABEL_FILTER_SQL = "SELECT review_id, business_id, label, text FROM review_train WHERE label IN (0, 4)"
PREPARE_CORPUS_SQL = (f"SELECT review_id AS id, label, {word_tokens_sql()} AS tokens "
                      "FROM review_train WHERE label IN (0, 4)")
BAG_OF_WORDS_SQL = (f"WITH d AS ({KEPT_TRAIN_SQL.replace('{table}', 'review_train')}), "
                    "t AS (SELECT doc, id, label, unnest(tokens) AS word FROM d) "
                    "SELECT id, label, word, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY doc, id, label, word")
CLASS_FREQUENCIES_SQL = (f"WITH d AS ({KEPT_TRAIN_SQL.replace('{table}', 'review_train')}), "
                         "t AS (SELECT label, unnest(tokens) AS word FROM d) "
                         "SELECT word, CAST(sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS used_negative, "
                         "CAST(sum(CASE WHEN label = 4 THEN 1 ELSE 0 END) AS BIGINT) AS used_positive "
                         "FROM t GROUP BY word")
TOKEN_STREAM_SQL = (f"WITH d AS ({KEPT_TRAIN_SQL.replace('{table}', 'review_test')}) "
                    "SELECT id, label, unnest(tokens) AS word FROM d")
ASSIGN_IDS_SQL = ("SELECT row_number() OVER (ORDER BY label DESC, review_id) AS id, review_id, label "
                  "FROM review_train WHERE label IN (0, 4)")
VOCABULARY_SIZE_SQL = (
    "WITH k AS (SELECT text FROM review_train WHERE label IN (0, 4)), "
    f"w AS (SELECT DISTINCT unnest({word_tokens_sql()}) AS t FROM k), "
    f"a AS (SELECT DISTINCT unnest({alpha_tokens_sql()}) AS t FROM k), "
    "s AS (SELECT count(*) AS n FROM w JOIN a USING (t)) "
    "SELECT 'word' AS tokenizer, (SELECT count(*) FROM w) AS vocabulary, (SELECT n FROM s) AS shared "
    "UNION ALL SELECT 'alpha', (SELECT count(*) FROM a), (SELECT n FROM s)")
CORPUS_PROFILE_SQL = (
    f"WITH s AS (SELECT label, review_id, len({word_tokens_sql()}) AS n FROM review_train) "
    "SELECT label, count(*) AS row_count, count(DISTINCT review_id) AS distinct_ids, "
    "CAST(coalesce(sum(n), 0) AS BIGINT) AS tokens, CAST(coalesce(max(n), 0) AS BIGINT) AS max_tokens, "
    "count(*) FILTER (WHERE n = 0) AS empty_rows FROM s GROUP BY label")
REVIEW_QUALITY_CHECK_SQL = (
    "SELECT review_id, CASE WHEN label IS NULL THEN 'null_label' WHEN label NOT IN (0, 4) THEN 'other_label' "
    f"WHEN len({word_tokens_sql()}) = 0 THEN 'no_tokens' ELSE 'kept' END AS status FROM review_train")
REVIEW_DEDUP_SQL = "SELECT DISTINCT review_id, business_id, label, text FROM review_train"
DUPLICATE_TEXTS_SQL = ("SELECT text, count(DISTINCT review_id) AS review_ids, count(DISTINCT label) AS labels "
                       "FROM review_train WHERE text IS NOT NULL GROUP BY text HAVING count(DISTINCT review_id) >= 2")
REVIEW_VARIANT_LOAD_SQL = "SELECT review_id, business_id, label, text FROM review_train"
