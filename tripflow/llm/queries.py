"""The training-data operators applied to a folder of corpus tables.

Each function takes ``(spark, folder)``, reads its whole table and returns one
result for the whole corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.byte_bpe import decode_documents, encode_documents
from tripflow.llm.exact_topk import exact_top_k
from tripflow.llm.hyper_langid import held_out, identify, learn_prototypes
from tripflow.llm.jaccard_join import jaccard_groups
from tripflow.llm.line_rules import judge_lines
from tripflow.llm.packing import pack_documents
from tripflow.llm.paragraph_dedup import repeated_passages
from tripflow.llm.piece_nbest import segment_documents
from tripflow.llm.quality_ftrl import fit, score_quality, training_rows
from tripflow.llm.scratch import Scratch, small_side
from tripflow.llm.token_counts import section_tokens
from tripflow.llm.vector_codes import codebook_digest, complete_vectors, encode_vectors, learn_codebooks
from tripflow.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets overlap by 90 percent or more."""
    return jaccard_groups(read_table(spark, folder, "documents"), size=3, percent=90)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return exact_top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Line-based quality statistics and verdict of every document."""
    judged = judge_lines(read_table(spark, folder, "documents"))
    statistics = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", "n_words", *statistics, "base_failed", "kept", "n_failed_words")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a passage stands that other places repeat, and which of them goes."""
    return repeated_passages(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    prototypes = learn_prototypes(docs.where(~held_out(5, 0)))
    found = identify(docs.select("doc_id", "text"), prototypes)
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    chosen = training_rows(labels.where(~held_out(4, 2) & F.col("label").isNotNull()))
    weights = fit(docs.join(small_side(chosen), "doc_id"))
    scored = score_quality(docs, weights)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded as a whole."""
    return section_tokens(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The two best segmentations of every document: score, pieces and the text decoded from them."""
    model = vocabulary("piece_bpe_32k.model")
    return segment_documents(read_table(spark, folder, "documents"), model, n=2, decode=True)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte codes of all complete vectors, with their errors alone and summed over equal labels."""
    vectors = complete_vectors(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    books = learn_codebooks(vectors.select("vec_id", "embedding"))
    encoded = Scratch(spark, "vector-codes").keep(encode_vectors(vectors, books))
    per_label = encoded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return encoded.join(small_side(per_label), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(read_table(spark, folder, "documents"), ranks)
    return decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
