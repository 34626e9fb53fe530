"""The corpus operators applied to a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm import chat, importance, jaccard_join, language_id, licences, line_dedup, mixing, packing, quality
from spendcast.llm import substring_dedup, toxicity, vector_codes, vector_dedup

#: The ASCII white space that separates words.
SPACES = " \t\n\x0b\f\r"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def cut_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document, and a digest of the words that stay."""
    cut = substring_dedup.cut_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"), n=13)
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES)), "[\\x20\\x09-\\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of three-word shingles and its group of documents that share 90 % of them."""
    return jaccard_join.similar_groups(_table(spark, tables_dir, "documents").select("doc_id", "text"), n=3, percent=90)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))


#: The mixture: mostly prose, and half of it English; sources of one language count alike.
WEIGHTS = {
    "domain": {"prose": 0.9, "tables": 0.1},
    "language": {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15, "unknown": 0.01},
}


def source_levels() -> dict[str, Column]:
    """The tree that the mixture's weights refer to."""
    domain = F.when(F.contains("text", F.lit(" | ")), "tables").otherwise("prose")
    return {"domain": domain, "language": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for a mixture of half the corpus' size, without their texts."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, source_levels(), WEIGHTS, share=0.5, max_epochs=4, seed=1).drop("text")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: places, labels and how complete the best notice is."""
    return licences.scan_licences(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def _remainder(parts: int) -> Column:
    """A fixed split of the documents into ``parts`` by their ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is never learned from."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _remainder(5) == 0)
    found = language_id.identify_languages(docs.select("doc_id", "text", "held_out"), docs.where("not held_out").select("text", "lang"))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and reads turns and learned text back from the result."""
    written = chat.format_reply_trees(chat.threads(conversations))

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(texts: pd.Series, learned: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, learned):
            turns = chat.read_turns(text)
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            loss = "".join(chat.unescape(text[s["start"] : s["end"]]) for s in spans)
            digests = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (said, loss)]
            out.append((len(turns), digests[0], len(loss), digests[1], len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return written.select(F.col("tree").alias("conv_id"), read_back("formatted", "learned").alias("read")).select("conv_id", "read.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; a quarter of them is never learned from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", _remainder(4) == 2)
    labels = _table(spark, tables_dir, "labels").where(_remainder(4) != 2)
    return toxicity.score_toxicity(docs, labels).select("doc_id", "held_out", "score", "predicted")


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, how many others are near-equal to it and which one stands for its group."""
    return vector_dedup.link_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), threshold=0.9)


def documents_like_the_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document looks like the benchmark's texts, and the twentieth drawn by that."""
    docs, target = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = importance.rank_by_likeness(docs.select("doc_id", "text"), target.select("text"), percent=5, least_words=20, seed=42)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with its error and that of all vectors of its label."""
    coded, books = vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    found = vector_codes.with_label_errors(coded)
    digest = F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256")
    return found.select("vec_id", "code", "error", "label_error", digest)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, how many of them many documents repeat, and a digest of the text that stays."""
    left = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"), least_chars=40, least_docs=5)
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    return left.select("doc_id", "n_lines", "n_dropped", kept)
