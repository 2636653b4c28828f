"""Corpus jobs: each takes (spark, tables_folder), runs an operator over a whole table and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.llm.benchmark_leaks import find_leaks
from bizreg.llm.language import held_out, learn_languages, predict_language
from bizreg.llm.near_duplicates import near_duplicate_groups
from bizreg.llm.piece_counts import INNER, count_pieces
from bizreg.llm.pieces import SPACE, encode_texts
from bizreg.llm.quality import is_good, learn_quality, score_quality
from bizreg.llm.repeated_lines import remove_repeated_lines
from bizreg.llm.secrets import KINDS, find_secrets, spans_text
from bizreg.llm.text_scores import score_texts
from bizreg.llm.vector_search import top_inner_products
from bizreg.llm.warc import read_archives, write_archives
from bizreg.plans.tables import table
from bizreg.session import scratch_path


def piece_model() -> str:
    """Model file of the byte-pair pieces, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_vocabulary() -> list[str]:
    """The model's pieces as word pieces: those after a space start words, others continue them; single characters do both."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    inner = {p for p in pieces if SPACE not in p}
    starts = {p[1:] for p in pieces if p.startswith(SPACE) and p.strip(SPACE) == p[1:] != ""} | {p for p in inner if len(p) == 1}
    return sorted(starts) + sorted(INNER + p for p in inner)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its shingle count and the group of near copies it belongs to."""
    return near_duplicate_groups(table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    test = held_out(3, 1)
    predicted = predict_language(docs, learn_languages(docs, ~test))
    return predicted.select("doc_id", test.alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the passages that stand earlier in the corpus."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its piece ids and of the text they decode to."""
    coded = encode_texts(table(spark, base_dir, "documents"), piece_model())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the benchmark items that its text contains."""
    leaks = find_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return leaks.select("doc_id", "items", (F.size("items") > 0).alias("leaked"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all pages as WARC archives and returns what reading them back gives, one row per page."""
    records = read_archives(write_archives(table(spark, base_dir, "pages"), scratch_path(spark, "warc")))
    page = r"urn:page:(-?\d+)"
    revisit = F.col("record_type") == "revisit"
    return records.select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
        F.when(revisit, F.col("payload_length")).otherwise(F.length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_extract("payload_digest", "sha1:(.*)", 1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", F.when(revisit, F.regexp_extract("refers_to", page, 1).cast("long")).alias("refers_to"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten rows with the highest inner products for every hundredth vector."""
    return top_inner_products(table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_piece_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of words and of greedy word pieces."""
    return count_pieces(table(spark, base_dir, "documents"), piece_vocabulary())


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of the documents."""
    test = held_out(7, 2)
    scores = score_texts(table(spark, base_dir, "documents"), ~test)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's secrets: how many each pattern finds, a digest of those, and the places of all."""
    found = find_secrets(table(spark, base_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{KINDS[i]}") for i in range(3)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
                        spans_text(F.array_sort(F.concat("base", "added"))).alias("spans"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's chance of being a good text, learned from three quarters of the labelled ones."""
    docs, test = table(spark, base_dir, "documents").select("doc_id", "text"), held_out(4, 2)
    labels = table(spark, base_dir, "labels").select("doc_id", "quality")
    network = learn_quality(docs, labels.where(~test))
    return score_quality(docs, network).select("doc_id", test.alias("held_out"), "score", is_good().alias("predicted"))
