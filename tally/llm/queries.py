"""Each operator applied to a whole table of a folder of Parquet tables.

The queries return compact digests of the operators' results: ids, counts,
positions and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.alignment import align_tokenizers, default_tokenizers
from tally.llm.chunks import remove_repeated_chunks
from tally.llm.contamination import benchmark_matches
from tally.llm.lines import drop_repeated_lines
from tally.llm.packing import default_tokenizer, pack_documents
from tally.llm.repeats import remove_repeats
from tally.llm.secrets import find_secrets
from tally.llm.similar import similar_documents
from tally.llm.spelling import spelling_forms, word_counts
from tally.llm.tokens import count_tokens, default_vocabulary
from tally.llm.topk import top_vectors
from tally.llm.toxicity import fit_toxicity, held_out, score_toxicity
from tally.llm.warc import read_archives, write_archives
from tally.session import fresh_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return similar_documents(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by a model fitted on the labels that
    are not held out."""
    docs = _table(spark, folder, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, _table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the plain kinds, a checksum of
    their positions, and the positions of all."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.col("spans")
    plain = F.filter(spans, lambda s: s["kind"] != "guess")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_documents(_table(spark, folder, "documents"), default_tokenizer())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back."""
    path = fresh_location(spark, "archives")
    write_archives(_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings that earlier text holds."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_chunks_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the chunks that earlier text holds."""
    return remove_repeated_chunks(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return top_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words and unigram tokens of every document."""
    return count_tokens(_table(spark, folder, "documents"), default_vocabulary())


#: What repeated_lines_dropped returns, over a view named documents.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, place, line,
           translate(trim(line, E' \t\n\x0b\f\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                 generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
          FROM documents)
), repeated AS (
    SELECT key, max(doc_id) AS last FROM lines WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT doc_id, place, line, last IS NOT NULL AND last != doc_id AS dropped FROM lines LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long lines that many documents hold."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document align between two vocabularies."""
    return align_tokenizers(_table(spark, folder, "documents"), *default_tokenizers())


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every frequent word of the documents, after one
    occurrence in 199 lost a letter."""
    return spelling_forms(word_counts(_table(spark, folder, "documents"), noise=199))
